-- Scalar columns with at least one value and no value twice.
SELECT table_name, column_name, n_distinct, n_null FROM (
SELECT 'region' AS table_name, 'r_regionkey' AS column_name, count(DISTINCT r_regionkey) AS n_distinct, count(*) - count(r_regionkey) AS n_null, count(r_regionkey) AS n_present FROM region
UNION ALL
SELECT 'region' AS table_name, 'r_name' AS column_name, count(DISTINCT r_name) AS n_distinct, count(*) - count(r_name) AS n_null, count(r_name) AS n_present FROM region
UNION ALL
SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, count(DISTINCT n_nationkey) AS n_distinct, count(*) - count(n_nationkey) AS n_null, count(n_nationkey) AS n_present FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_name' AS column_name, count(DISTINCT n_name) AS n_distinct, count(*) - count(n_name) AS n_null, count(n_name) AS n_present FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, count(DISTINCT n_regionkey) AS n_distinct, count(*) - count(n_regionkey) AS n_null, count(n_regionkey) AS n_present FROM nation
UNION ALL
SELECT 'customer' AS table_name, 'c_custkey' AS column_name, count(DISTINCT c_custkey) AS n_distinct, count(*) - count(c_custkey) AS n_null, count(c_custkey) AS n_present FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_name' AS column_name, count(DISTINCT c_name) AS n_distinct, count(*) - count(c_name) AS n_null, count(c_name) AS n_present FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, count(DISTINCT c_nationkey) AS n_distinct, count(*) - count(c_nationkey) AS n_null, count(c_nationkey) AS n_present FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_acctbal' AS column_name, count(DISTINCT c_acctbal) AS n_distinct, count(*) - count(c_acctbal) AS n_null, count(c_acctbal) AS n_present FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_mktsegment' AS column_name, count(DISTINCT c_mktsegment) AS n_distinct, count(*) - count(c_mktsegment) AS n_null, count(c_mktsegment) AS n_present FROM customer
UNION ALL
SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, count(DISTINCT s_suppkey) AS n_distinct, count(*) - count(s_suppkey) AS n_null, count(s_suppkey) AS n_present FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_name' AS column_name, count(DISTINCT s_name) AS n_distinct, count(*) - count(s_name) AS n_null, count(s_name) AS n_present FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, count(DISTINCT s_nationkey) AS n_distinct, count(*) - count(s_nationkey) AS n_null, count(s_nationkey) AS n_present FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_acctbal' AS column_name, count(DISTINCT s_acctbal) AS n_distinct, count(*) - count(s_acctbal) AS n_null, count(s_acctbal) AS n_present FROM supplier
UNION ALL
SELECT 'part' AS table_name, 'p_partkey' AS column_name, count(DISTINCT p_partkey) AS n_distinct, count(*) - count(p_partkey) AS n_null, count(p_partkey) AS n_present FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_name' AS column_name, count(DISTINCT p_name) AS n_distinct, count(*) - count(p_name) AS n_null, count(p_name) AS n_present FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_brand' AS column_name, count(DISTINCT p_brand) AS n_distinct, count(*) - count(p_brand) AS n_null, count(p_brand) AS n_present FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_type' AS column_name, count(DISTINCT p_type) AS n_distinct, count(*) - count(p_type) AS n_null, count(p_type) AS n_present FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_size' AS column_name, count(DISTINCT p_size) AS n_distinct, count(*) - count(p_size) AS n_null, count(p_size) AS n_present FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_retailprice' AS column_name, count(DISTINCT p_retailprice) AS n_distinct, count(*) - count(p_retailprice) AS n_null, count(p_retailprice) AS n_present FROM part
UNION ALL
SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, count(DISTINCT o_orderkey) AS n_distinct, count(*) - count(o_orderkey) AS n_null, count(o_orderkey) AS n_present FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_custkey' AS column_name, count(DISTINCT o_custkey) AS n_distinct, count(*) - count(o_custkey) AS n_null, count(o_custkey) AS n_present FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, count(DISTINCT o_orderstatus) AS n_distinct, count(*) - count(o_orderstatus) AS n_null, count(o_orderstatus) AS n_present FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, count(DISTINCT o_totalprice) AS n_distinct, count(*) - count(o_totalprice) AS n_null, count(o_totalprice) AS n_present FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, count(DISTINCT o_orderdate) AS n_distinct, count(*) - count(o_orderdate) AS n_null, count(o_orderdate) AS n_present FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, count(DISTINCT o_orderpriority) AS n_distinct, count(*) - count(o_orderpriority) AS n_null, count(o_orderpriority) AS n_present FROM orders
UNION ALL
SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, count(DISTINCT l_orderkey) AS n_distinct, count(*) - count(l_orderkey) AS n_null, count(l_orderkey) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, count(DISTINCT l_partkey) AS n_distinct, count(*) - count(l_partkey) AS n_null, count(l_partkey) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, count(DISTINCT l_suppkey) AS n_distinct, count(*) - count(l_suppkey) AS n_null, count(l_suppkey) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linenumber' AS column_name, count(DISTINCT l_linenumber) AS n_distinct, count(*) - count(l_linenumber) AS n_null, count(l_linenumber) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_quantity' AS column_name, count(DISTINCT l_quantity) AS n_distinct, count(*) - count(l_quantity) AS n_null, count(l_quantity) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_extendedprice' AS column_name, count(DISTINCT l_extendedprice) AS n_distinct, count(*) - count(l_extendedprice) AS n_null, count(l_extendedprice) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_discount' AS column_name, count(DISTINCT l_discount) AS n_distinct, count(*) - count(l_discount) AS n_null, count(l_discount) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_tax' AS column_name, count(DISTINCT l_tax) AS n_distinct, count(*) - count(l_tax) AS n_null, count(l_tax) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_returnflag' AS column_name, count(DISTINCT l_returnflag) AS n_distinct, count(*) - count(l_returnflag) AS n_null, count(l_returnflag) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linestatus' AS column_name, count(DISTINCT l_linestatus) AS n_distinct, count(*) - count(l_linestatus) AS n_null, count(l_linestatus) AS n_present FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_shipdate' AS column_name, count(DISTINCT l_shipdate) AS n_distinct, count(*) - count(l_shipdate) AS n_null, count(l_shipdate) AS n_present FROM lineitem
UNION ALL
SELECT 'events' AS table_name, 'event_id' AS column_name, count(DISTINCT event_id) AS n_distinct, count(*) - count(event_id) AS n_null, count(event_id) AS n_present FROM events
UNION ALL
SELECT 'events' AS table_name, 'ts' AS column_name, count(DISTINCT ts) AS n_distinct, count(*) - count(ts) AS n_null, count(ts) AS n_present FROM events
UNION ALL
SELECT 'events' AS table_name, 'user_id' AS column_name, count(DISTINCT user_id) AS n_distinct, count(*) - count(user_id) AS n_null, count(user_id) AS n_present FROM events
UNION ALL
SELECT 'events' AS table_name, 'event_type' AS column_name, count(DISTINCT event_type) AS n_distinct, count(*) - count(event_type) AS n_null, count(event_type) AS n_present FROM events
UNION ALL
SELECT 'events' AS table_name, 'value' AS column_name, count(DISTINCT value) AS n_distinct, count(*) - count(value) AS n_null, count(value) AS n_present FROM events
UNION ALL
SELECT 'events' AS table_name, 'props' AS column_name, count(DISTINCT props) AS n_distinct, count(*) - count(props) AS n_null, count(props) AS n_present FROM events
UNION ALL
SELECT 'documents' AS table_name, 'doc_id' AS column_name, count(DISTINCT doc_id) AS n_distinct, count(*) - count(doc_id) AS n_null, count(doc_id) AS n_present FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'text' AS column_name, count(DISTINCT text) AS n_distinct, count(*) - count(text) AS n_null, count(text) AS n_present FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'lang' AS column_name, count(DISTINCT lang) AS n_distinct, count(*) - count(lang) AS n_null, count(lang) AS n_present FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'source' AS column_name, count(DISTINCT source) AS n_distinct, count(*) - count(source) AS n_null, count(source) AS n_present FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'n_chars' AS column_name, count(DISTINCT n_chars) AS n_distinct, count(*) - count(n_chars) AS n_null, count(n_chars) AS n_present FROM documents
UNION ALL
SELECT 'embeddings' AS table_name, 'vec_id' AS column_name, count(DISTINCT vec_id) AS n_distinct, count(*) - count(vec_id) AS n_null, count(vec_id) AS n_present FROM embeddings
UNION ALL
SELECT 'embeddings' AS table_name, 'label' AS column_name, count(DISTINCT label) AS n_distinct, count(*) - count(label) AS n_null, count(label) AS n_present FROM embeddings
UNION ALL
SELECT 'pages' AS table_name, 'page_id' AS column_name, count(DISTINCT page_id) AS n_distinct, count(*) - count(page_id) AS n_null, count(page_id) AS n_present FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'url' AS column_name, count(DISTINCT url) AS n_distinct, count(*) - count(url) AS n_null, count(url) AS n_present FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'html' AS column_name, count(DISTINCT html) AS n_distinct, count(*) - count(html) AS n_null, count(html) AS n_present FROM pages
UNION ALL
SELECT 'benchmark' AS table_name, 'item_id' AS column_name, count(DISTINCT item_id) AS n_distinct, count(*) - count(item_id) AS n_null, count(item_id) AS n_present FROM benchmark
UNION ALL
SELECT 'benchmark' AS table_name, 'text' AS column_name, count(DISTINCT text) AS n_distinct, count(*) - count(text) AS n_null, count(text) AS n_present FROM benchmark
UNION ALL
SELECT 'labels' AS table_name, 'doc_id' AS column_name, count(DISTINCT doc_id) AS n_distinct, count(*) - count(doc_id) AS n_null, count(doc_id) AS n_present FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'quality' AS column_name, count(DISTINCT quality) AS n_distinct, count(*) - count(quality) AS n_null, count(quality) AS n_present FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'toxic' AS column_name, count(DISTINCT toxic) AS n_distinct, count(*) - count(toxic) AS n_null, count(toxic) AS n_present FROM labels
UNION ALL
SELECT 'conversations' AS table_name, 'conv_id' AS column_name, count(DISTINCT conv_id) AS n_distinct, count(*) - count(conv_id) AS n_null, count(conv_id) AS n_present FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'turn' AS column_name, count(DISTINCT turn) AS n_distinct, count(*) - count(turn) AS n_null, count(turn) AS n_present FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'role' AS column_name, count(DISTINCT role) AS n_distinct, count(*) - count(role) AS n_null, count(role) AS n_present FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'text' AS column_name, count(DISTINCT text) AS n_distinct, count(*) - count(text) AS n_null, count(text) AS n_present FROM conversations
) WHERE n_present > 0 AND n_distinct = n_present
