WITH {staged_trips}
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       CAST(isodow(CAST(pickup_datetime AS DATE)) AS INTEGER) AS isodow,
       CAST((dayofyear(CAST(pickup_datetime AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
