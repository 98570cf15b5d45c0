WITH {staged_trips}
SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month,
       count(*) FILTER (WHERE airport_fee > 0) AS airport_trips,
       coalesce(sum(airport_fee) FILTER (WHERE airport_fee > 0), CAST(0 AS DECIMAL(38,10))) AS airport_fee_total
FROM staged_yellow GROUP BY 1
