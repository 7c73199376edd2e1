WITH wanted(table_name, status) AS (
    VALUES ('region', 'loaded'), ('nation', 'loaded'), ('customer', 'loaded'),
           ('supplier', 'loaded'), ('part', 'loaded'), ('orders', 'loaded'), ('lineitem', 'loaded'),
           ('events', 'loaded'), ('pages', 'loaded'), ('embeddings', 'refused'),
           ('absent_table', 'skipped')
),
source_rows(table_name, first_column, texts, cells) AS (
    SELECT 'region', r_regionkey, [r_name], [UNPACK(COLUMNS(*)::TEXT)]
    FROM region
    UNION ALL
    SELECT 'nation', n_nationkey, [n_name], [UNPACK(COLUMNS(*)::TEXT)]
    FROM nation
    UNION ALL
    SELECT 'customer', c_custkey, [c_name, c_mktsegment], [UNPACK(COLUMNS(*)::TEXT)]
    FROM customer
    UNION ALL
    SELECT 'supplier', s_suppkey, [s_name], [UNPACK(COLUMNS(*)::TEXT)]
    FROM supplier
    UNION ALL
    SELECT 'part', p_partkey, [p_name, p_brand, p_type], [UNPACK(COLUMNS(*)::TEXT)]
    FROM part
    UNION ALL
    SELECT 'orders', o_orderkey, [o_orderstatus, o_orderpriority], [UNPACK(COLUMNS(*)::TEXT)]
    FROM orders
    UNION ALL
    SELECT 'lineitem', l_orderkey, [l_returnflag, l_linestatus], [UNPACK(COLUMNS(*)::TEXT)]
    FROM lineitem
    UNION ALL
    SELECT 'events', event_id, [event_type, props], [UNPACK(COLUMNS(*)::TEXT)]
    FROM events
    UNION ALL
    SELECT 'pages', page_id, [url, html], [UNPACK(COLUMNS(*)::TEXT)]
    FROM pages
),
loaded AS (
    SELECT table_name, count(cells) AS target_rows,
           coalesce(sum(len([c FOR c IN cells IF c IS NULL OR c = ''])), 0)::BIGINT AS null_values,
           coalesce(sum(list_sum([strlen(t) FOR t IN texts])), 0)::BIGINT AS text_bytes,
           count(DISTINCT first_column) = count(cells) AS key_added
    FROM wanted LEFT JOIN source_rows USING (table_name)
    WHERE status = 'loaded'
    GROUP BY table_name
)
SELECT * FROM wanted LEFT JOIN loaded USING (table_name)
