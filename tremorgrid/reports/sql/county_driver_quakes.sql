SELECT county_fips,
       (row_number() OVER (county ORDER BY mag DESC, time_utc DESC, quake_id))::INT AS rank_no,
       quake_id, mag, time_utc, place, count(*) OVER county AS quakes_14d
FROM $counted_quakes
WINDOW county AS (PARTITION BY county_fips)
QUALIFY rank_no <= 3
