-- Copies, late arrival and delay of every distinct turn.
WITH c AS (SELECT session_id, seq, count(*) AS copies, any_value(arrived_at) AS arrived_at, any_value(event_at) AS event_at
           FROM chat_turns GROUP BY 1, 2)
SELECT session_id, seq, copies,
       coalesce(min(arrived_at) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < arrived_at, false) AS is_late,
       CAST(floor(epoch_us(arrived_at - event_at) / 1000000) AS BIGINT) AS delay_seconds
FROM c
