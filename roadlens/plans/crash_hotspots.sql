-- Crashes, injury crashes and injury rate per 0.01-degree latitude/longitude cell; rows without coordinates left out.
WITH c AS (
  SELECT TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon,
         coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS injured
  FROM crash_history
)
SELECT CAST(floor(lat * 100.0) AS BIGINT) AS lat_cell, CAST(floor(lon * 100.0) AS BIGINT) AS lon_cell,
       CAST(count(*) AS BIGINT) AS crashes, CAST(count(*) FILTER (WHERE injured) AS BIGINT) AS injury_crashes,
       count(*) FILTER (WHERE injured) / count(*) AS injury_rate
FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
