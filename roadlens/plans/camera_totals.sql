-- Per street as of 2024-11-30: red-light and speed-camera violations over the last year and three months.
WITH v AS (SELECT DISTINCT ON (violation_row_id) *, CAST(violation_date AS TIMESTAMP) AS ts FROM camera_violations)
SELECT street,
  CAST(sum(coalesce(violations, 0)) FILTER (WHERE camera_kind = 'redlight' AND ts > TIMESTAMP '2024-11-30 00:00:00' - INTERVAL 1 YEAR AND ts <= TIMESTAMP '2024-11-30 00:00:00') AS BIGINT) AS redlight_year,
  CAST(sum(coalesce(violations, 0)) FILTER (WHERE camera_kind = 'redlight' AND ts > TIMESTAMP '2024-11-30 00:00:00' - INTERVAL 3 MONTH AND ts <= TIMESTAMP '2024-11-30 00:00:00') AS BIGINT) AS redlight_months,
  CAST(sum(coalesce(violations, 0)) FILTER (WHERE camera_kind = 'speed' AND ts > TIMESTAMP '2024-11-30 00:00:00' - INTERVAL 1 YEAR AND ts <= TIMESTAMP '2024-11-30 00:00:00') AS BIGINT) AS speed_year,
  CAST(sum(coalesce(violations, 0)) FILTER (WHERE camera_kind = 'speed' AND ts > TIMESTAMP '2024-11-30 00:00:00' - INTERVAL 3 MONTH AND ts <= TIMESTAMP '2024-11-30 00:00:00') AS BIGINT) AS speed_months
FROM v GROUP BY 1
