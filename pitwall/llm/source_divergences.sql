WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(own_count, 0) AS own_count
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own_count FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, own_count,
        1 + 1000000000::HUGEINT * (own_count + 1) // sum(own_count + 1) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN (SELECT DISTINCT lang, source AS item FROM texts) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE own_count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
