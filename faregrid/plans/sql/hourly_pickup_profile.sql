WITH {staged_trips}
SELECT taxi_type, CAST(isodow(pickup_datetime) AS INTEGER) AS isodow,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS total_trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
