SELECT quake_id, time_utc, mag, depth_km, place, lon, lat, county_fips, county_name, state_fips
FROM $silver
