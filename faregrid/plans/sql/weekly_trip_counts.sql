WITH {staged_trips}
SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST((dayofyear(CAST(pickup_datetime AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week,
       count(*) AS total_trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
