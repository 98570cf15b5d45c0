WITH {staged_trips},
c AS (SELECT taxi_type, pickup_location_id, count(*) AS trips FROM trips GROUP BY 1, 2),
n AS (SELECT taxi_type, sum(trips) AS n FROM c GROUP BY 1)
SELECT c.taxi_type, c.pickup_location_id, c.trips FROM c JOIN n USING (taxi_type)
WHERE c.pickup_location_id IS NOT NULL AND c.trips >= 0.01 * n.n
