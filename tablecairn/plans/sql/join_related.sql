-- Line items through orders to customers per segment and priority.
SELECT c.c_mktsegment, o.o_orderpriority, count(*) AS n_lines, count(DISTINCT o.o_orderkey) AS n_orders,
       sum(l.l_quantity) AS quantity
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY 1, 2
