-- Nations with customers only, suppliers only, or both (set semantics: a null key equals a null key).
WITH c AS (SELECT DISTINCT c_nationkey AS k FROM customer), s AS (SELECT DISTINCT s_nationkey AS k FROM supplier),
u AS (SELECT k FROM c UNION SELECT k FROM s),
i AS (SELECT k FROM c INTERSECT SELECT k FROM s),
x AS (SELECT k FROM c EXCEPT SELECT k FROM s)
SELECT u.k AS nationkey, n.n_name,
       EXISTS (SELECT 1 FROM c WHERE c.k IS NOT DISTINCT FROM u.k) AS in_customers,
       EXISTS (SELECT 1 FROM s WHERE s.k IS NOT DISTINCT FROM u.k) AS in_suppliers,
       CASE WHEN EXISTS (SELECT 1 FROM i WHERE i.k IS NOT DISTINCT FROM u.k) THEN 'both'
            WHEN EXISTS (SELECT 1 FROM x WHERE x.k IS NOT DISTINCT FROM u.k) THEN 'customers_only'
            ELSE 'suppliers_only' END AS set_label
FROM u LEFT JOIN nation n ON n.n_nationkey = u.k
