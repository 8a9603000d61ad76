-- Per segment: mean speed above 0 in the 7 days before 2024-12-20 12:00:00, in the 7 days before that, and the change.
WITH r AS (
  SELECT DISTINCT reading_id, segment_id, observed_at, speed FROM segment_readings
  WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 14 DAY
    AND observed_at <= TIMESTAMP '2024-12-20 12:00:00'
), w AS (
  SELECT *, observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 7 DAY AS this_week FROM r
)
SELECT segment_id,
       avg(speed) FILTER (WHERE this_week) AS speed_this_week,
       avg(speed) FILTER (WHERE NOT this_week) AS speed_prior_week,
       CAST(count(*) FILTER (WHERE this_week) AS BIGINT) AS readings_this_week,
       CAST(count(*) FILTER (WHERE NOT this_week) AS BIGINT) AS readings_prior_week,
       avg(speed) FILTER (WHERE this_week) - avg(speed) FILTER (WHERE NOT this_week) AS speed_change
FROM w GROUP BY 1
