-- One message per object record of each array body: 22 fields (four renamed) and the JSON message.
WITH r AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS b FROM feed_responses WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), e AS (
  SELECT response_id, fetched_at, CAST(g.i - 1 AS INTEGER) AS position, json_extract(b, '$[' || (g.i - 1) || ']') AS rec
  FROM r, generate_series(1, CAST(json_array_length(b) AS BIGINT)) AS g(i)
), o AS (
  SELECT * FROM e WHERE json_type(rec) = 'OBJECT'
)
SELECT *, CAST(json_object('crash_record_id', crash_record_id, 'crash_date', crash_date, 'crash_hour', crash_hour, 'crash_day_of_week', crash_day_of_week, 'crash_month', crash_month, 'posted_speed_limit', posted_speed_limit, 'weather_condition', weather_condition, 'lighting_condition', lighting_condition, 'first_crash_type', first_crash_type, 'trafficway_type', trafficway_type, 'roadway_surface_cond', roadway_surface_cond, 'street_alignment', street_alignment, 'road_defect', road_defect, 'crash_type', crash_type, 'damage', damage, 'main_cause', main_cause, 'secondary_cause', secondary_cause, 'street_number', street_number, 'street_direction', street_direction, 'street_name', street_name, 'latitude', latitude, 'longitude', longitude) AS VARCHAR) AS message FROM (
SELECT response_id, position,
       json_extract_string(rec, '$.crash_record_id') AS crash_record_id,
       json_extract_string(rec, '$.crash_date') AS crash_date,
       json_extract_string(rec, '$.crash_hour') AS crash_hour,
       json_extract_string(rec, '$.crash_day_of_week') AS crash_day_of_week,
       json_extract_string(rec, '$.crash_month') AS crash_month,
       json_extract_string(rec, '$.posted_speed_limit') AS posted_speed_limit,
       json_extract_string(rec, '$.weather_condition') AS weather_condition,
       json_extract_string(rec, '$.lighting_condition') AS lighting_condition,
       json_extract_string(rec, '$.first_crash_type') AS first_crash_type,
       json_extract_string(rec, '$.trafficway_type') AS trafficway_type,
       json_extract_string(rec, '$.roadway_surface_cond') AS roadway_surface_cond,
       json_extract_string(rec, '$.alignment') AS street_alignment,
       json_extract_string(rec, '$.road_defect') AS road_defect,
       json_extract_string(rec, '$.crash_type') AS crash_type,
       json_extract_string(rec, '$.damage') AS damage,
       json_extract_string(rec, '$.prim_contributory_cause') AS main_cause,
       json_extract_string(rec, '$.sec_contributory_cause') AS secondary_cause,
       json_extract_string(rec, '$.street_no') AS street_number,
       json_extract_string(rec, '$.street_direction') AS street_direction,
       json_extract_string(rec, '$.street_name') AS street_name,
       json_extract_string(rec, '$.latitude') AS latitude,
       json_extract_string(rec, '$.longitude') AS longitude
FROM o)
