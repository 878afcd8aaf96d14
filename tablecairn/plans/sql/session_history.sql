-- Earlier user and assistant messages of the same epoch for each user or assistant turn.
WITH t AS (SELECT DISTINCT ON (session_id, seq) * FROM chat_turns),
e AS (SELECT *, sum(CASE WHEN role = 'reset' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq) AS epoch FROM t),
h AS (SELECT e.session_id, e.seq, e.role,
             list({'role': p.role, 'content': p.content} ORDER BY p.seq) FILTER (WHERE p.seq IS NOT NULL) AS history
      FROM e LEFT JOIN e p ON p.session_id = e.session_id AND p.epoch = e.epoch AND p.seq < e.seq
                          AND p.role IN ('user', 'assistant')
      WHERE e.role IN ('user', 'assistant') GROUP BY 1, 2, 3)
SELECT session_id, seq, role, CAST(len(coalesce(history, [])) AS INTEGER) AS n_history, coalesce(history, []) AS history FROM h
