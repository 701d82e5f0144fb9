SELECT unnest(list_filter([
         if(time_utc >= TIMESTAMPTZ '2024-01-23 00:00:00+00'
            AND time_utc < TIMESTAMPTZ '2024-01-30 00:00:00+00', 'week', NULL),
         if(county_fips = '04049', 'county', NULL),
         if(state_fips = '10', 'state', NULL),
         if(lon BETWEEN -121 AND -115 AND lat BETWEEN 32 AND 38, 'box', NULL)
       ], lambda name: name IS NOT NULL)) AS lookup_name,
       quake_id, county_fips, time_utc, mag
FROM $silver
