-- The second page of the ten most expensive orders.
SELECT CAST(10 + row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS position, o_orderkey, o_totalprice
FROM (SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10 OFFSET 10)
