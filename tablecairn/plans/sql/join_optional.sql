-- Every order with its number of line items.
SELECT o.o_orderkey, count(l.l_orderkey) AS n_lines, count(l.l_orderkey) > 0 AS has_lines
FROM orders o LEFT JOIN lineitem l ON o.o_orderkey = l.l_orderkey
GROUP BY o.o_orderkey
