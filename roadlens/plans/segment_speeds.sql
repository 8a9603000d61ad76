-- Per segment as of 2024-12-20 12:00:00: mean speed above 0 over the last month, week, day and hour, and the latest speed.
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM segment_readings
), k AS (
  SELECT r.* FROM r JOIN road_segments s USING (segment_id)
  WHERE r.speed IS NOT NULL AND r.observed_at <= TIMESTAMP '2024-12-20 12:00:00'
), cur AS (
  SELECT segment_id, arg_max(speed, (observed_at, reading_id)) AS speed_now FROM k GROUP BY 1
), m AS (
  SELECT segment_id,
    avg(speed) FILTER (WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 MONTH) AS speed_month,
    avg(speed) FILTER (WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 7 DAY) AS speed_week,
    avg(speed) FILTER (WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 DAY) AS speed_day,
    avg(speed) FILTER (WHERE speed > 0 AND observed_at > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 HOUR) AS speed_hour
  FROM k GROUP BY 1
)
SELECT s.segment_id, s.street, s.from_street, s.to_street, s.traffic_direction,
       m.speed_month, m.speed_week, m.speed_day, m.speed_hour, CAST(cur.speed_now AS INTEGER) AS speed_now
FROM cur JOIN m USING (segment_id) JOIN road_segments s USING (segment_id)
