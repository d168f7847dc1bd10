SELECT weather_date, tmax_c, tmin_c, precipitation_mm, snow_mm, station_count, weather_condition FROM weather
