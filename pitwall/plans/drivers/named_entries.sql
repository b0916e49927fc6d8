SELECT result_id, race_id, race_year, race_round, circuit_id, circuit_name, circuit_country, driver_id, forename,
    surname, constructor_id, constructor_name, car_number, race_date, position_order AS final_position
FROM results
LEFT JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id)
