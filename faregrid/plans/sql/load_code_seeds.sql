SELECT FIELD, CAST(CODE AS INTEGER) AS CODE, VALUE, FEED FROM trip_codes
