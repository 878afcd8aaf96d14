-- Grouped, distinct and filtered aggregates over line items.
SELECT l_returnflag, l_linestatus, count(*) AS n_lines, sum(l_quantity) AS sum_qty, avg(l_discount) AS avg_disc,
       count(DISTINCT l_orderkey) AS n_orders, count(*) FILTER (WHERE l_discount > 0.05) AS n_discounted
FROM lineitem GROUP BY 1, 2
