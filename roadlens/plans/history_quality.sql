-- Per cleaning input column: rows, NULLs, blanks and values failing the column's rule.
WITH h AS (
  SELECT *,
    (CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
          THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END) IS NOT NULL AS ok_date,
    TRY_CAST(trim(posted_speed_limit) AS DOUBLE) IS NOT NULL AS ok_speed,
    TRY_CAST(trim(injuries_total) AS DOUBLE) IS NOT NULL AS ok_injuries,
    coalesce(regexp_full_match(trim(crash_hour), '[+-]?[0-9]+') AND TRY_CAST(trim(crash_hour) AS INTEGER) BETWEEN 0 AND 23, false) AS ok_hour,
    coalesce(regexp_full_match(trim(crash_day_of_week), '[+-]?[0-9]+') AND TRY_CAST(trim(crash_day_of_week) AS INTEGER) BETWEEN 1 AND 7, false) AS ok_dow,
    coalesce(regexp_full_match(trim(crash_month), '[+-]?[0-9]+') AND TRY_CAST(trim(crash_month) AS INTEGER) BETWEEN 1 AND 12, false) AS ok_month
  FROM crash_history
), cols AS (
  SELECT 'crash_record_id' AS column_name, crash_record_id AS v, true AS ok FROM h
  UNION ALL SELECT 'crash_date', crash_date, ok_date FROM h
  UNION ALL SELECT 'posted_speed_limit', posted_speed_limit, ok_speed FROM h
  UNION ALL SELECT 'device_condition', device_condition, true FROM h
  UNION ALL SELECT 'weather_condition', weather_condition, true FROM h
  UNION ALL SELECT 'lighting_condition', lighting_condition, true FROM h
  UNION ALL SELECT 'roadway_surface_cond', roadway_surface_cond, true FROM h
  UNION ALL SELECT 'road_defect', road_defect, true FROM h
  UNION ALL SELECT 'injuries_total', injuries_total, ok_injuries FROM h
  UNION ALL SELECT 'crash_hour', crash_hour, ok_hour FROM h
  UNION ALL SELECT 'crash_day_of_week', crash_day_of_week, ok_dow FROM h
  UNION ALL SELECT 'crash_month', crash_month, ok_month FROM h
)
SELECT column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '\s*') AND NOT ok) AS BIGINT) AS invalid
FROM cols GROUP BY 1
