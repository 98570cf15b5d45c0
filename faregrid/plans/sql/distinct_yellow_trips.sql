SELECT DISTINCT * FROM yellow_tripdata
