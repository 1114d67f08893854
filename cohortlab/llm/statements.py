"""Straightforward DuckDB SQL reference implementations that define the expected results of some queries."""

JACCARD_CLASSES = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), postings AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size FROM worded LEFT JOIN postings USING (row_no) GROUP BY ALL
), sized AS (
    SELECT * FROM postings JOIN sizes USING (row_no)
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM sizes
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = sizes.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = sizes.row_no) AS n_links
FROM sizes
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(lower(text), '[a-z0-9\x{C0}-\x{1FFF}\x{3000}-\x{10FFFF}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT row_no, is_item, id, n, place,
           [word, lead(word) OVER text, lead(word, 2) OVER text,
            lead(word, 3) OVER text, lead(word, 4) OVER text] AS run
    FROM (SELECT row_no, is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded)
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
), postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT DISTINCT row_no, is_item, id, array_to_string(run[1:width], ' ') AS shingle
          FROM ahead JOIN widths ON place + width - 1 <= n AND (NOT is_item OR width = least(n, 5)))
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS containment,
       count(*) AS n_shared, item.size AS n_item_shingles
FROM postings doc JOIN postings item ON doc.shingle = item.shingle AND item.is_item AND NOT doc.is_item
GROUP BY doc.row_no, item.row_no, doc.id, item.id, item.size
HAVING 100 * count(*) >= 80 * item.size
"""

DIVERGENCE_AUDIT = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 30
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER of_source AS p,
           1 + 1000000000 * (sum(n) OVER of_term + 5) // (sum(n) OVER of_lang + 5 * count(*) OVER of_source) AS q
    FROM counts
    WINDOW of_source AS (PARTITION BY lang, source), of_term AS (PARTITION BY lang, term),
           of_lang AS (PARTITION BY lang)
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS units, len(units) AS n,
           [('0x' || sha256(concat('7:', doc_id))[i : i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1 : low], ''), '') AS prefix,
           coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1 :], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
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
