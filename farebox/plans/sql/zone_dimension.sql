-- Zone dimension from the zone lookup, values unchanged.
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
