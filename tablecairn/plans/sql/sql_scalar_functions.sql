-- Yearly order counts and rounded average prices per priority label.
SELECT CAST(year(o_orderdate) AS INTEGER) AS year,
       lower(trim(substr(o_orderpriority, strpos(o_orderpriority, '-') + 1))) AS label,
       count(*) AS n_orders, round(avg(o_totalprice), 2) AS avg_price,
       CAST(date_trunc('month', min(o_orderdate)) AS DATE) AS first_month
FROM orders GROUP BY 1, 2
