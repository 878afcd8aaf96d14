-- Customer balances by region and nation with subtotals.
SELECT r.r_name, n.n_name, CAST(grouping(r.r_name) + grouping(n.n_name) AS INTEGER) AS level,
       count(*) AS n_customers, sum(c.c_acctbal) AS total_acctbal
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY ROLLUP (r.r_name, n.n_name)
