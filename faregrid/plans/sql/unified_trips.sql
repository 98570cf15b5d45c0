WITH {staged_trips}
SELECT * FROM zoned
