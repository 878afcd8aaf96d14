-- Parts counted in price bands (a range join to an inline table).
WITH bands(band, low, high) AS (VALUES ('low', 0, 1000), ('mid', 1000, 1500), ('high', 1500, 1000000))
SELECT b.band, count(p.p_partkey) AS n_parts, avg(p.p_size) AS avg_size
FROM bands b LEFT JOIN part p ON p.p_retailprice >= b.low AND p.p_retailprice < b.high
GROUP BY b.band
