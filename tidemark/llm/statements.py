"""Brute-force reference implementations of some `queries` in DuckDB SQL. Tables must have unique ids."""

# Connected components: label each node with the smallest node it can reach.
# Requires `nodes` (node) and symmetric `links` (a, b).
_COMPONENTS = """
    reached AS (
        SELECT node, node AS label FROM nodes
        UNION SELECT b, label FROM reached JOIN links ON a = node WHERE label < b
    ),
    components AS (SELECT node, min(label) AS component_id FROM reached GROUP BY node)
"""

PAYLOADS_AND_REVISITS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ),
    referred AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referred
"""

COSINE_GROUPS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS node FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
            AND list_bool_or([part <> 0 FOR part IN embedding])
    ),
    links AS MATERIALIZED (
        SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other
        ON one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
    ),
    {_COMPONENTS}
    SELECT node AS vec_id, count(b) AS n_links, component_id, node = component_id AS kept
    FROM components LEFT JOIN links ON a = node GROUP BY node, component_id
"""

CONTAINED_ITEMS_SQL = r"""
    WITH worded AS (
        SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark
        )
    ),
    runs AS MATERIALIZED (
        SELECT is_item, id, least(total, 5) AS own_width, list(word) OVER (
            PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS run
        FROM (
            SELECT is_item, id, len(words) AS total, unnest(words) AS word,
                unnest(range(len(words))) AS place
            FROM worded
        )
    ),
    items AS (SELECT DISTINCT id AS item_id, run AS shingle FROM runs WHERE is_item AND len(run) = own_width),
    sizes AS (SELECT item_id, count(*) AS size FROM items GROUP BY item_id),
    held AS (
        SELECT DISTINCT id AS doc_id, run[1:width] AS shingle
        FROM runs JOIN (SELECT DISTINCT len(shingle) AS width FROM items) ON len(run) >= width
        WHERE NOT is_item
    )
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN items USING (shingle) JOIN sizes USING (item_id)
    GROUP BY doc_id, item_id, size HAVING 100 * count(*) >= 80 * size
"""

SHINGLE_GROUPS_SQL = rf"""
    WITH RECURSIVE nodes AS (SELECT doc_id AS node FROM documents),
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    runs AS (
        SELECT doc_id, place, total, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS shingle
        FROM (
            SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM worded
        )
    ),
    shingles AS MATERIALIZED (SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(total - 4, 0)),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT one.doc_id AS a, other.doc_id AS b FROM sets one JOIN sets other USING (shingle)
        GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
    ),
    {_COMPONENTS}
    SELECT node AS doc_id, count(shingle) AS n_shingles, component_id
    FROM components LEFT JOIN shingles ON doc_id = node GROUP BY node, component_id
"""

INFILLED_LINES_SQL = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
            [('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
        FROM documents
    ),
    cut AS (
        SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS ends,
            coalesce(array_to_string(lines[:ends[1]], ''), '') AS prefix,
            coalesce(array_to_string(lines[ends[1] + 1:ends[2]], ''), '') AS middle,
            coalesce(array_to_string(lines[ends[2] + 1:], ''), '') AS suffix,
            CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    )
    SELECT doc_id, n, form,
        CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
        CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
        sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
            ELSE whole END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM cut
"""
