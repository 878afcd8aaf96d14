-- Rows, null rows and null share per column of the shared tables.
SELECT 'region' AS table_name, 'r_regionkey' AS column_name, count(*) AS n_rows, count(*) - count(r_regionkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(r_regionkey)) / count(*) END AS null_share FROM region
UNION ALL
SELECT 'region' AS table_name, 'r_name' AS column_name, count(*) AS n_rows, count(*) - count(r_name) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(r_name)) / count(*) END AS null_share FROM region
UNION ALL
SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, count(*) AS n_rows, count(*) - count(n_nationkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(n_nationkey)) / count(*) END AS null_share FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_name' AS column_name, count(*) AS n_rows, count(*) - count(n_name) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(n_name)) / count(*) END AS null_share FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, count(*) AS n_rows, count(*) - count(n_regionkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(n_regionkey)) / count(*) END AS null_share FROM nation
UNION ALL
SELECT 'customer' AS table_name, 'c_custkey' AS column_name, count(*) AS n_rows, count(*) - count(c_custkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(c_custkey)) / count(*) END AS null_share FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_name' AS column_name, count(*) AS n_rows, count(*) - count(c_name) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(c_name)) / count(*) END AS null_share FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, count(*) AS n_rows, count(*) - count(c_nationkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(c_nationkey)) / count(*) END AS null_share FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_acctbal' AS column_name, count(*) AS n_rows, count(*) - count(c_acctbal) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(c_acctbal)) / count(*) END AS null_share FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_mktsegment' AS column_name, count(*) AS n_rows, count(*) - count(c_mktsegment) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(c_mktsegment)) / count(*) END AS null_share FROM customer
UNION ALL
SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, count(*) AS n_rows, count(*) - count(s_suppkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(s_suppkey)) / count(*) END AS null_share FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_name' AS column_name, count(*) AS n_rows, count(*) - count(s_name) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(s_name)) / count(*) END AS null_share FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, count(*) AS n_rows, count(*) - count(s_nationkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(s_nationkey)) / count(*) END AS null_share FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_acctbal' AS column_name, count(*) AS n_rows, count(*) - count(s_acctbal) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(s_acctbal)) / count(*) END AS null_share FROM supplier
UNION ALL
SELECT 'part' AS table_name, 'p_partkey' AS column_name, count(*) AS n_rows, count(*) - count(p_partkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_partkey)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_name' AS column_name, count(*) AS n_rows, count(*) - count(p_name) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_name)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_brand' AS column_name, count(*) AS n_rows, count(*) - count(p_brand) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_brand)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_type' AS column_name, count(*) AS n_rows, count(*) - count(p_type) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_type)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_size' AS column_name, count(*) AS n_rows, count(*) - count(p_size) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_size)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_retailprice' AS column_name, count(*) AS n_rows, count(*) - count(p_retailprice) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(p_retailprice)) / count(*) END AS null_share FROM part
UNION ALL
SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, count(*) AS n_rows, count(*) - count(o_orderkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_orderkey)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_custkey' AS column_name, count(*) AS n_rows, count(*) - count(o_custkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_custkey)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, count(*) AS n_rows, count(*) - count(o_orderstatus) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_orderstatus)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, count(*) AS n_rows, count(*) - count(o_totalprice) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_totalprice)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, count(*) AS n_rows, count(*) - count(o_orderdate) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_orderdate)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, count(*) AS n_rows, count(*) - count(o_orderpriority) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(o_orderpriority)) / count(*) END AS null_share FROM orders
UNION ALL
SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, count(*) AS n_rows, count(*) - count(l_orderkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_orderkey)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, count(*) AS n_rows, count(*) - count(l_partkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_partkey)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, count(*) AS n_rows, count(*) - count(l_suppkey) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_suppkey)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linenumber' AS column_name, count(*) AS n_rows, count(*) - count(l_linenumber) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_linenumber)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_quantity' AS column_name, count(*) AS n_rows, count(*) - count(l_quantity) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_quantity)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_extendedprice' AS column_name, count(*) AS n_rows, count(*) - count(l_extendedprice) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_extendedprice)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_discount' AS column_name, count(*) AS n_rows, count(*) - count(l_discount) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_discount)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_tax' AS column_name, count(*) AS n_rows, count(*) - count(l_tax) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_tax)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_returnflag' AS column_name, count(*) AS n_rows, count(*) - count(l_returnflag) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_returnflag)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linestatus' AS column_name, count(*) AS n_rows, count(*) - count(l_linestatus) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_linestatus)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_shipdate' AS column_name, count(*) AS n_rows, count(*) - count(l_shipdate) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(l_shipdate)) / count(*) END AS null_share FROM lineitem
UNION ALL
SELECT 'events' AS table_name, 'event_id' AS column_name, count(*) AS n_rows, count(*) - count(event_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(event_id)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'events' AS table_name, 'ts' AS column_name, count(*) AS n_rows, count(*) - count(ts) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(ts)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'events' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(user_id)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'events' AS table_name, 'event_type' AS column_name, count(*) AS n_rows, count(*) - count(event_type) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(event_type)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'events' AS table_name, 'value' AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(value)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'events' AS table_name, 'props' AS column_name, count(*) AS n_rows, count(*) - count(props) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(props)) / count(*) END AS null_share FROM events
UNION ALL
SELECT 'documents' AS table_name, 'doc_id' AS column_name, count(*) AS n_rows, count(*) - count(doc_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(doc_id)) / count(*) END AS null_share FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'text' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(text)) / count(*) END AS null_share FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'lang' AS column_name, count(*) AS n_rows, count(*) - count(lang) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(lang)) / count(*) END AS null_share FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'source' AS column_name, count(*) AS n_rows, count(*) - count(source) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(source)) / count(*) END AS null_share FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'n_chars' AS column_name, count(*) AS n_rows, count(*) - count(n_chars) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(n_chars)) / count(*) END AS null_share FROM documents
UNION ALL
SELECT 'embeddings' AS table_name, 'vec_id' AS column_name, count(*) AS n_rows, count(*) - count(vec_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(vec_id)) / count(*) END AS null_share FROM embeddings
UNION ALL
SELECT 'embeddings' AS table_name, 'embedding' AS column_name, count(*) AS n_rows, count(*) - count(embedding) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(embedding)) / count(*) END AS null_share FROM embeddings
UNION ALL
SELECT 'embeddings' AS table_name, 'label' AS column_name, count(*) AS n_rows, count(*) - count(label) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(label)) / count(*) END AS null_share FROM embeddings
UNION ALL
SELECT 'pages' AS table_name, 'page_id' AS column_name, count(*) AS n_rows, count(*) - count(page_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(page_id)) / count(*) END AS null_share FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'url' AS column_name, count(*) AS n_rows, count(*) - count(url) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(url)) / count(*) END AS null_share FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'html' AS column_name, count(*) AS n_rows, count(*) - count(html) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(html)) / count(*) END AS null_share FROM pages
UNION ALL
SELECT 'benchmark' AS table_name, 'item_id' AS column_name, count(*) AS n_rows, count(*) - count(item_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(item_id)) / count(*) END AS null_share FROM benchmark
UNION ALL
SELECT 'benchmark' AS table_name, 'text' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(text)) / count(*) END AS null_share FROM benchmark
UNION ALL
SELECT 'labels' AS table_name, 'doc_id' AS column_name, count(*) AS n_rows, count(*) - count(doc_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(doc_id)) / count(*) END AS null_share FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'quality' AS column_name, count(*) AS n_rows, count(*) - count(quality) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(quality)) / count(*) END AS null_share FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'toxic' AS column_name, count(*) AS n_rows, count(*) - count(toxic) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(toxic)) / count(*) END AS null_share FROM labels
UNION ALL
SELECT 'conversations' AS table_name, 'conv_id' AS column_name, count(*) AS n_rows, count(*) - count(conv_id) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(conv_id)) / count(*) END AS null_share FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'turn' AS column_name, count(*) AS n_rows, count(*) - count(turn) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(turn)) / count(*) END AS null_share FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'role' AS column_name, count(*) AS n_rows, count(*) - count(role) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(role)) / count(*) END AS null_share FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'text' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(text)) / count(*) END AS null_share FROM conversations
