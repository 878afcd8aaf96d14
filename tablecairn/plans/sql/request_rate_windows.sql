-- Hourly distinct requests per source, leaving out rows more than 24 hours older than any earlier arrival.
WITH r AS (SELECT *, row_number() OVER () AS pos FROM question_requests),
m AS (SELECT *, max(received_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r),
ok AS (SELECT * FROM m WHERE prev_max IS NULL OR received_at >= prev_max - INTERVAL 24 HOUR)
SELECT source_id, date_trunc('hour', received_at) AS window_start, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (WHERE session_id IS NOT NULL AND session_id <> '') AS n_with_session
FROM ok GROUP BY 1, 2
