-- One typed row per object record of each array body, with the point location split.
WITH r AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS b FROM feed_responses WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), e AS (
  SELECT response_id, fetched_at, CAST(g.i - 1 AS INTEGER) AS position, json_extract(b, '$[' || (g.i - 1) || ']') AS rec
  FROM r, generate_series(1, CAST(json_array_length(b) AS BIGINT)) AS g(i)
), o AS (
  SELECT * FROM e WHERE json_type(rec) = 'OBJECT'
)
SELECT response_id, position, fetched_at,
       json_extract_string(rec, '$.crash_record_id') AS crash_record_id, json_extract_string(rec, '$.crash_date') AS crash_date,
       json_extract_string(rec, '$.posted_speed_limit') AS posted_speed_limit, json_extract_string(rec, '$.street_no') AS street_no,
       json_extract_string(rec, '$.street_direction') AS street_direction, json_extract_string(rec, '$.street_name') AS street_name,
       json_extract_string(rec, '$.injuries_total') AS injuries_total, json_extract_string(rec, '$.latitude') AS latitude,
       json_extract_string(rec, '$.longitude') AS longitude,
       TRY_CAST(json_extract(rec, '$.location.coordinates[0]') AS DOUBLE) AS location_longitude,
       TRY_CAST(json_extract(rec, '$.location.coordinates[1]') AS DOUBLE) AS location_latitude,
       json_extract_string(rec, '$.":@computed_region_rpca_8um6"') AS computed_region
FROM o
