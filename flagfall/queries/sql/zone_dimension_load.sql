SELECT location_id, borough, zone_name, service_zone, is_airport_zone, is_mapped_zone FROM zones
