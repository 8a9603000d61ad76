-- Per listed street as of 2024-12-20 12:00:00: last year's crashes and injury crashes, last month's mean
-- moving speed over its segments, and last year's camera violations.
WITH h AS (
  SELECT street_name AS street,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS ts,
         coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS injured
  FROM crash_history
), crashes AS (
  SELECT street, count(*) AS crashes_year, count(*) FILTER (WHERE injured) AS injury_crashes_year
  FROM h WHERE street IS NOT NULL AND ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 YEAR
    AND ts <= TIMESTAMP '2024-12-20 12:00:00'
  GROUP BY 1
), r AS (
  SELECT DISTINCT reading_id, segment_id, speed FROM segment_readings
  WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 MONTH
    AND observed_at <= TIMESTAMP '2024-12-20 12:00:00'
), speeds AS (
  SELECT s.street, avg(r.speed) AS mean_speed_month FROM r JOIN road_segments s USING (segment_id) GROUP BY 1
), v AS (
  SELECT DISTINCT violation_row_id, street, violations FROM camera_violations
  WHERE CAST(violation_date AS TIMESTAMP) > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 YEAR
    AND CAST(violation_date AS TIMESTAMP) <= TIMESTAMP '2024-12-20 12:00:00'
), cams AS (
  SELECT street, CAST(coalesce(sum(violations), 0) AS BIGINT) AS violations_year FROM v GROUP BY 1
)
SELECT d.street, CAST(coalesce(c.crashes_year, 0) AS BIGINT) AS crashes_year,
       CAST(coalesce(c.injury_crashes_year, 0) AS BIGINT) AS injury_crashes_year,
       sp.mean_speed_month, cm.violations_year
FROM (SELECT DISTINCT street FROM street_directory WHERE street IS NOT NULL) d
LEFT JOIN crashes c USING (street) LEFT JOIN speeds sp USING (street) LEFT JOIN cams cm USING (street)
