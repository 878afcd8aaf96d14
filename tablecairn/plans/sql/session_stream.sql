-- Final per-turn history length and lateness of the turn stream.
WITH t AS (SELECT DISTINCT ON (session_id, seq) * FROM chat_turns),
e AS (SELECT *, sum(CASE WHEN role = 'reset' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq) AS epoch FROM t),
h AS (SELECT *, coalesce(sum(CASE WHEN role IN ('user', 'assistant') THEN 1 ELSE 0 END)
                OVER (PARTITION BY session_id, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS history_len,
             coalesce(min(arrived_at) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < arrived_at, false) AS is_late
      FROM e)
SELECT session_id, seq, role, history_len, is_late FROM h WHERE role IN ('user', 'assistant')
