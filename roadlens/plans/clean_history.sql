-- The 20-column cleaned table: one row per history row, exact text codes, strict date parse.
SELECT crash_record_id,
       strftime(CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                     THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END, '%m/%d/%Y %H:%M:%S') AS crash_date,
       posted_speed_limit, crash_hour, crash_day_of_week, crash_month,
       CAST(CASE WHEN device_condition = 'FUNCTIONING PROPERLY' THEN 1 WHEN device_condition = 'UNKNOWN' THEN 0 ELSE -1 END AS INTEGER) AS device_faulty,
       CAST(coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS INTEGER) AS injuries,
       CAST(CASE WHEN road_defect = 'NO DEFECTS' THEN -1 WHEN road_defect = 'UNKNOWN' THEN 0 ELSE 1 END AS INTEGER) AS road_defect_int,
       CAST(coalesce(roadway_surface_cond = 'DRY', false) AS INTEGER) AS roadway_dry,
       CAST(coalesce(roadway_surface_cond = 'WET', false) AS INTEGER) AS roadway_wet,
       CAST(coalesce(roadway_surface_cond = 'ICE', false) AS INTEGER) AS roadway_ice,
       CAST(coalesce(roadway_surface_cond = 'SNOW OR SLUSH', false) AS INTEGER) AS roadway_snow_slush,
       CAST(coalesce(lighting_condition = 'DAYLIGHT', false) AS INTEGER) AS daylight,
       CAST(coalesce(lighting_condition = 'DUSK', false) AS INTEGER) AS dusk,
       CAST(coalesce(lighting_condition = 'DAWN', false) AS INTEGER) AS dawn,
       CAST(coalesce(lighting_condition = 'DARKNESS, LIGHTED ROAD', false) AS INTEGER) AS dark_with_light,
       CAST(coalesce(lighting_condition = 'DARKNESS', false) AS INTEGER) AS dark_no_light,
       CAST(coalesce(weather_condition IN ('CLEAR', 'UNKNOWN'), false) AS INTEGER) AS weather_clear,
       CAST(floor(TRY_CAST(trim(posted_speed_limit) AS DOUBLE) / 10) AS BIGINT) AS posted_speed_limit_int
FROM crash_history
