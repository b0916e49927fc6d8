WITH cars AS (
    SELECT result_id, coalesce(nationality, 'Unknown') AS nationality
    FROM results LEFT JOIN constructors USING (constructor_id)
), kept AS (SELECT list(DISTINCT nationality ORDER BY nationality)[2:] AS levels FROM cars)
SELECT result_id, nationality,
    CASE WHEN list_contains(levels, nationality) THEN 'nationality_' || nationality END AS indicator_name,
    [(level = nationality)::INT FOR level IN levels] AS indicators
FROM (SELECT *, (SELECT levels FROM kept) AS levels FROM cars)
