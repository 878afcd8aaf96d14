-- Failed model calls per purpose and day with the most frequent error.
WITH r AS (SELECT DISTINCT * FROM model_replies),
b AS (SELECT purpose, CAST(replied_at AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE reply IS NULL) AS failed FROM r GROUP BY 1, 2),
e AS (SELECT purpose, CAST(replied_at AS DATE) AS day, error, count(*) AS n FROM r WHERE reply IS NULL AND error IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT purpose, day, error AS top_error FROM e QUALIFY row_number() OVER (PARTITION BY purpose, day ORDER BY n DESC, error) = 1)
SELECT b.purpose, b.day, b.calls, b.failed, b.failed / b.calls AS failure_share, t.top_error FROM b LEFT JOIN t USING (purpose, day)
