-- Crashes per number of accepted deliveries, and how many changed between deliveries.
WITH m AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, loaded_at, msg_value FROM feed_messages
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
),
per AS (
  SELECT crash_record_id, count(*) AS deliveries,
         count(DISTINCT (coalesce(crash_record_id, chr(0)), coalesce(crash_date, chr(0)), coalesce(crash_hour, chr(0)), coalesce(crash_day_of_week, chr(0)), coalesce(crash_month, chr(0)), coalesce(posted_speed_limit, chr(0)), coalesce(weather_condition, chr(0)), coalesce(lighting_condition, chr(0)), coalesce(first_crash_type, chr(0)), coalesce(trafficway_type, chr(0)), coalesce(roadway_surface_cond, chr(0)), coalesce(street_alignment, chr(0)), coalesce(road_defect, chr(0)), coalesce(crash_type, chr(0)), coalesce(damage, chr(0)), coalesce(main_cause, chr(0)), coalesce(secondary_cause, chr(0)), coalesce(street_number, chr(0)), coalesce(street_direction, chr(0)), coalesce(street_name, chr(0)), coalesce(latitude, chr(0)), coalesce(longitude, chr(0)))) AS versions
  FROM acc GROUP BY 1
)
SELECT CAST(deliveries AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS changed_crashes
FROM per GROUP BY 1
