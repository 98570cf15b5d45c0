WITH {staged_trips},
m AS (
    SELECT taxi_type, strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, sum(total_amount) AS total_revenue
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT c.taxi_type, c.trip_month, c.total_revenue, p.total_revenue AS previous_revenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 OR c.total_revenue IS NULL THEN NULL
            ELSE CAST(c.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) - 1 END AS change_ratio
FROM m c LEFT JOIN m p ON c.taxi_type = p.taxi_type
    AND p.trip_month = strftime(CAST(c.trip_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
