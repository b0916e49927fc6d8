-- uses: dated_results
WITH cars AS (
    SELECT result_id, coalesce(nationality, 'Unknown') AS nationality, race_year = max(race_year) OVER () AS is_new
    FROM dated_results LEFT JOIN constructors USING (constructor_id)
), learned AS (SELECT coalesce(list(DISTINCT nationality ORDER BY nationality), []) AS levels FROM cars WHERE NOT is_new)
SELECT result_id, nationality, NOT list_contains(levels, nationality) AS is_unseen,
    [(level = nationality)::INT FOR level IN levels] AS indicators
FROM (SELECT *, (SELECT levels FROM learned) AS levels FROM cars WHERE is_new)
