-- Per nation: customers with orders, without orders, above the average balance.
SELECT n.n_name,
       count(c.c_custkey) AS n_customers,
       count(c.c_custkey) FILTER (WHERE EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)) AS n_with_orders,
       count(c.c_custkey) FILTER (WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)) AS n_without_orders,
       count(c.c_custkey) FILTER (WHERE c.c_acctbal > (SELECT avg(c_acctbal) FROM customer)) AS n_above_avg
FROM nation n LEFT JOIN customer c ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name
