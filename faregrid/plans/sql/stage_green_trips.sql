WITH {staged_trips}
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, ehail_fee, pickup_borough, pickup_zone, pickup_service_zone,
       dropoff_borough, dropoff_zone, dropoff_service_zone
FROM zoned WHERE taxi_type = 'GREEN'
