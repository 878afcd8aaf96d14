-- Mid-priced open or pending orders with a priority band.
SELECT o_orderkey, o_totalprice,
       CASE WHEN o_orderpriority LIKE '1-%' OR o_orderpriority LIKE '2-%' THEN 'urgent' ELSE 'normal' END AS band,
       CAST(year(o_orderdate) AS INTEGER) AS year
FROM orders WHERE o_totalprice BETWEEN 100000 AND 200000 AND o_orderstatus IN ('O', 'P')
