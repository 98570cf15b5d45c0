WITH {staged_trips},
timed AS (
    SELECT taxi_type, pickup_datetime AS started, dropoff_datetime AS ended FROM trips
    UNION ALL
    SELECT 'FHV', pickup_datetime, dropOff_datetime FROM fhv_tripdata
),
whole AS (SELECT * FROM timed WHERE ended > started),
changes AS (
    SELECT taxi_type, started AS moment, 1 AS change FROM whole
    UNION ALL
    SELECT taxi_type, ended, -1 FROM whole
    UNION ALL
    SELECT DISTINCT taxi_type, CAST(CAST(started AS DATE) AS TIMESTAMP), 0 FROM whole
),
under_way AS (
    SELECT DISTINCT taxi_type, moment, sum(change) OVER (PARTITION BY taxi_type ORDER BY moment) AS trips FROM changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY trips DESC, moment) AS place
    FROM under_way
)
SELECT taxi_type, CAST(moment AS DATE) AS trip_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at
FROM ranked
WHERE place = 1 AND (taxi_type, CAST(moment AS DATE)) IN (SELECT (taxi_type, CAST(started AS DATE)) FROM whole)
