SELECT race_id, count(observed_at) AS reading_count, avg(temperature) AS temperature,
    avg(precipitation) AS precipitation, avg(windspeed) AS windspeed
FROM races LEFT JOIN (SELECT *, year(make_timestamp(epoch_us(observed_at))) AS race_year FROM race_weather)
    USING (series_id, race_year, race_round)
GROUP BY race_id
