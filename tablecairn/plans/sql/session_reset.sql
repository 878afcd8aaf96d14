-- Epoch of every distinct turn: resets in its session up to its seq.
WITH t AS (SELECT DISTINCT ON (session_id, seq) * FROM chat_turns)
SELECT session_id, seq, role,
       sum(CASE WHEN role = 'reset' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq) AS epoch,
       role = 'reset' AS is_reset
FROM t
