"""DuckDB equivalents of the ``queries`` expressible in SQL. Each reads views named after the source tables."""

BALANCED_SHARDS = """
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
    cut AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INTEGER AS shard
        FROM sized
    )
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
    windows AS (
        SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS phrase
        FROM items
    ),
    phrases AS (
        SELECT doc_id, width, unnest(starts) AS start,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS phrase
        FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM docs, (SELECT DISTINCT width FROM items))
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
        FROM (SELECT *, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (phrase))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""
