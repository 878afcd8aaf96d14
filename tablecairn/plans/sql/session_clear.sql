-- Non-reset turns with epoch and earlier user/assistant turns of the same epoch.
WITH t AS (SELECT DISTINCT ON (session_id, seq) * FROM chat_turns),
e AS (SELECT *, sum(CASE WHEN role = 'reset' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq) AS epoch FROM t)
SELECT session_id, seq, role, epoch,
       coalesce(sum(CASE WHEN role IN ('user', 'assistant') THEN 1 ELSE 0 END)
                OVER (PARTITION BY session_id, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_history
FROM e WHERE role <> 'reset'
