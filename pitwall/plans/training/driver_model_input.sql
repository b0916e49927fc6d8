-- uses: driver_season_table
SELECT result_id,
    coalesce(CASE WHEN regexp_full_match(finish_position, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trunc(try_cast(finish_position AS DOUBLE)) AS INT) END, 20) AS finish_position,
    coalesce(grid, 20) AS grid,
    coalesce(temperature, avg(temperature) OVER ()) AS temperature,
    coalesce(precipitation, avg(precipitation) OVER ()) AS precipitation,
    coalesce(windspeed, avg(windspeed) OVER ()) AS windspeed,
    circuit_wins_before, circuit_starts_before, circuit_laps_before, circuit_laps_led_before,
    coalesce(season_podiums, 0) AS season_podiums, coalesce(recent_dnf_rate, 0) AS recent_dnf_rate,
    coalesce(recent_points, 0) AS recent_points, coalesce(season_laps_led, 0) AS season_laps_led,
    coalesce(standings_points_before, 0) AS standings_points_before,
    coalesce(standings_position_before, 0) AS standings_position_before,
    coalesce(season_wins_before, 0) AS season_wins_before
FROM driver_season_table
