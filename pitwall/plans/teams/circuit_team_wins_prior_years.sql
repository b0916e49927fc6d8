-- uses: first_results
WITH years AS (
    SELECT constructor_id, circuit_id, race_year, count(*) FILTER (position_order = 1) AS wins
    FROM first_results GROUP BY ALL
), raced AS (
    SELECT *, sum(wins) OVER (
        PARTITION BY constructor_id, circuit_id ORDER BY race_year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent
    FROM years
), winning AS (
    SELECT *, sum(wins) OVER (
        PARTITION BY constructor_id, circuit_id ORDER BY race_year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent
    FROM years WHERE wins > 0
)
SELECT DISTINCT race_id, constructor_id,
    coalesce(winning.recent, 0)::BIGINT AS team_circuit_wins_3y,
    coalesce(raced.recent, 0)::BIGINT AS raced_years_wins
FROM first_results
JOIN raced USING (constructor_id, circuit_id, race_year)
LEFT JOIN winning USING (constructor_id, circuit_id, race_year)
