WITH {staged_trips},
bounds AS (SELECT min(CAST(pickup_datetime AS DATE)) AS lo, max(CAST(pickup_datetime AS DATE)) AS hi FROM trips),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds)
SELECT d AS "DATE", CAST(year(d) AS INTEGER) AS "YEAR", CAST(month(d) AS INTEGER) AS "MONTH",
       CAST(day(d) AS INTEGER) AS "DAY", CAST(quarter(d) AS INTEGER) AS "QUARTER",
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS "WEEK", CAST(isodow(d) AS INTEGER) AS "ISODOW",
       CAST(dayofyear(d) AS INTEGER) AS "DOY", CAST(isoyear(d) AS INTEGER) AS "ISO_YEAR_NUM"
FROM days
