WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), forms AS (
    SELECT page_id, 'written' AS form, host, path FROM parts
    UNION ALL
    SELECT page_id, 'canonical', regexp_replace(string_split(host, '@')[-1], '[.]?(:[0-9]*)?$', ''), if(path = '', '/', path)
    FROM parts
), longest AS (
    SELECT page_id, form, host, path, rule_host || rule_path AS rule, rule_verdict
    FROM forms LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id, form ORDER BY length(rule_host || rule_path) DESC) = 1
)
SELECT page_id, w.host, w.path, w.rule, coalesce(w.rule_verdict, c.rule_verdict, 'allow') AS verdict,
    c.rule AS canonical_rule
FROM longest w JOIN longest c USING (page_id)
WHERE w.form = 'written' AND c.form = 'canonical'
