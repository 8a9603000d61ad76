-- The model's feature encoding of every current crash (no device condition in messages: -1).
WITH m AS (
  SELECT msg_partition, msg_offset, loaded_at, msg_value FROM feed_messages
), t AS (
  SELECT *, try(decode(msg_value)) AS txt FROM m
), j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS js FROM t
), c AS (
  SELECT *,
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'malformed'
         WHEN regexp_full_match(txt, '\s*') THEN 'empty'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(js, '$.crash_record_id') IS DISTINCT FROM 'VARCHAR'
              OR json_extract_string(js, '$.crash_record_id') = '' THEN 'missing_id'
    END AS reason
  FROM j
), acc AS (
  SELECT msg_partition, msg_offset, loaded_at,
         json_extract_string(js, '$.crash_record_id') AS crash_record_id,
         json_extract_string(js, '$.crash_date') AS crash_date,
         json_extract_string(js, '$.crash_hour') AS crash_hour,
         json_extract_string(js, '$.crash_day_of_week') AS crash_day_of_week,
         json_extract_string(js, '$.crash_month') AS crash_month,
         json_extract_string(js, '$.posted_speed_limit') AS posted_speed_limit,
         json_extract_string(js, '$.weather_condition') AS weather_condition,
         json_extract_string(js, '$.lighting_condition') AS lighting_condition,
         json_extract_string(js, '$.first_crash_type') AS first_crash_type,
         json_extract_string(js, '$.trafficway_type') AS trafficway_type,
         json_extract_string(js, '$.roadway_surface_cond') AS roadway_surface_cond,
         json_extract_string(js, '$.street_alignment') AS street_alignment,
         json_extract_string(js, '$.road_defect') AS road_defect,
         json_extract_string(js, '$.crash_type') AS crash_type,
         json_extract_string(js, '$.damage') AS damage,
         json_extract_string(js, '$.main_cause') AS main_cause,
         json_extract_string(js, '$.secondary_cause') AS secondary_cause,
         json_extract_string(js, '$.street_number') AS street_number,
         json_extract_string(js, '$.street_direction') AS street_direction,
         json_extract_string(js, '$.street_name') AS street_name,
         json_extract_string(js, '$.latitude') AS latitude,
         json_extract_string(js, '$.longitude') AS longitude
  FROM c WHERE reason IS NULL
), s1 AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY crash_record_id, msg_partition ORDER BY msg_offset DESC) = 1
), cur AS (
  SELECT * FROM s1 QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY loaded_at DESC, msg_partition DESC) = 1
)
SELECT crash_record_id,
       CAST(CASE WHEN regexp_full_match(trim(crash_hour), '[+-]?[0-9]+') THEN TRY_CAST(trim(crash_hour) AS INTEGER) END AS INTEGER) AS crash_hour,
       CAST(-1 AS INTEGER) AS device_faulty,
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
FROM cur
