-- Mean speed on a street in the hour before and the hour after its crashes, by joining every crash with the readings near it.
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
), x AS (
  SELECT street_name AS street, CASE WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
         THEN try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g') END AS t
  FROM cur WHERE street_name IN (SELECT street FROM road_segments)
), r AS (
  SELECT s.street, d.observed_at, d.speed
  FROM (SELECT DISTINCT reading_id, segment_id, observed_at, speed FROM segment_readings WHERE speed > 0) d JOIN road_segments s USING (segment_id)
), p AS (
  SELECT x.street, r.speed, r.observed_at <= x.t AS earlier
  FROM x JOIN r ON r.street = x.street AND r.observed_at > x.t - INTERVAL 1 HOUR AND r.observed_at <= x.t + INTERVAL 1 HOUR
), a AS (
  SELECT street, count(*) FILTER (WHERE earlier) AS readings_before, avg(speed) FILTER (WHERE earlier) AS speed_before,
         count(*) FILTER (WHERE NOT earlier) AS readings_after, avg(speed) FILTER (WHERE NOT earlier) AS speed_after
  FROM p GROUP BY 1
)
SELECT street, crashes, coalesce(readings_before, 0) AS readings_before, speed_before, coalesce(readings_after, 0) AS readings_after, speed_after
FROM (SELECT street, count(*) AS crashes FROM x WHERE t IS NOT NULL GROUP BY 1) LEFT JOIN a USING (street)
