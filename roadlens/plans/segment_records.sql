-- Segment cells folded into one row per (street, row key): latest cell per field wins.
WITH c AS (
  SELECT street, row_key, substr("column", 7) AS field, arg_max(value, cell_seq) AS value
  FROM report_cells WHERE report = 'segment_speeds' GROUP BY ALL
), p AS (
  SELECT street, row_key,
         decode(max(value) FILTER (WHERE field = 'from_street')) AS from_street, decode(max(value) FILTER (WHERE field = 'to_street')) AS to_street, decode(max(value) FILTER (WHERE field = 'traffic_direction')) AS traffic_direction,
         decode(max(value) FILTER (WHERE field = 'speed_month')) AS speed_month, decode(max(value) FILTER (WHERE field = 'speed_week')) AS speed_week, decode(max(value) FILTER (WHERE field = 'speed_day')) AS speed_day,
         decode(max(value) FILTER (WHERE field = 'speed_hour')) AS speed_hour, max(value) FILTER (WHERE field = 'speed_now') AS speed_now
  FROM c GROUP BY 1, 2
)
SELECT street,
       CASE WHEN regexp_full_match(trim(substr(row_key, length(street) + 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(row_key, length(street) + 1)) AS BIGINT) END AS segment_id,
       from_street, to_street, traffic_direction,
       TRY_CAST(trim(speed_month) AS DOUBLE) AS speed_month, TRY_CAST(trim(speed_week) AS DOUBLE) AS speed_week,
       TRY_CAST(trim(speed_day) AS DOUBLE) AS speed_day, TRY_CAST(trim(speed_hour) AS DOUBLE) AS speed_hour,
       CASE WHEN octet_length(speed_now) >= 4 THEN
         CAST(CASE WHEN CAST(('0x' || substr(hex(speed_now), 1, 8)) AS BIGINT) >= 2147483648 THEN CAST(('0x' || substr(hex(speed_now), 1, 8)) AS BIGINT) - 4294967296 ELSE CAST(('0x' || substr(hex(speed_now), 1, 8)) AS BIGINT) END AS INTEGER)
       END AS speed_now
FROM p
