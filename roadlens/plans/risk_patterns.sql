-- Combinations of two or three circumstances that at least a hundredth of all rows have: every row's are listed and counted.
WITH r AS (
  SELECT row_number() OVER () AS id, coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS hurt,
         [(1, 'posted_speed_limit=' || posted_speed_limit), (2, 'traffic_control_device=' || traffic_control_device),
          (3, 'device_condition=' || device_condition), (4, 'weather_condition=' || weather_condition),
          (5, 'lighting_condition=' || lighting_condition), (6, 'first_crash_type=' || first_crash_type),
          (7, 'trafficway_type=' || trafficway_type), (8, 'alignment=' || alignment), (9, 'roadway_surface_cond=' || roadway_surface_cond),
          (10, 'road_defect=' || road_defect), (11, 'prim_contributory_cause=' || prim_contributory_cause)] AS items
  FROM crash_history
), i AS (
  SELECT id, hurt, item[1] AS place, item[2] AS item FROM (SELECT id, hurt, unnest(items) AS item FROM r) WHERE item[2] IS NOT NULL
), c AS (
  SELECT [a.item, b.item] AS circumstances, a.hurt FROM i a JOIN i b ON a.id = b.id AND a.place < b.place
  UNION ALL
  SELECT [a.item, b.item, c.item], a.hurt FROM i a JOIN i b ON a.id = b.id AND a.place < b.place JOIN i c ON b.id = c.id AND b.place < c.place
)
SELECT circumstances, count(*) AS crashes, count_if(hurt)::BIGINT AS injury_crashes, count_if(hurt) / count(*) AS injury_rate,
       count_if(hurt) / count(*) / nullif((SELECT count_if(hurt) / count(*) FROM r), 0) AS lift
FROM c GROUP BY circumstances HAVING count(*) * 100 >= (SELECT count(*) FROM r)
