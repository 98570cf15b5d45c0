SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
