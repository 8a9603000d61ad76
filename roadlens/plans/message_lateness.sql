-- Crashes per whole day between the crash time and the first accepted delivery.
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
),
first AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY loaded_at, msg_offset) = 1
)
SELECT CAST(floor(date_diff('microsecond', CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g') END, loaded_at) / 86400000000.0) AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS crashes
FROM first GROUP BY 1
