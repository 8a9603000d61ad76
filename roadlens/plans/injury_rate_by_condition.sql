-- Injury rate per raw value of each of the five encoded condition fields.
WITH pairs AS (
  SELECT 'device_condition' AS condition, device_condition AS value, injuries_total FROM crash_history
  UNION ALL SELECT 'road_defect', road_defect, injuries_total FROM crash_history
  UNION ALL SELECT 'roadway_surface_cond', roadway_surface_cond, injuries_total FROM crash_history
  UNION ALL SELECT 'lighting_condition', lighting_condition, injuries_total FROM crash_history
  UNION ALL SELECT 'weather_condition', weather_condition, injuries_total FROM crash_history
)
SELECT condition, value,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS BIGINT) AS injury_crashes,
       count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) / count(*) AS injury_rate
FROM pairs GROUP BY 1, 2
