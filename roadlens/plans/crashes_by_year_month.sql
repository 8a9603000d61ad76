-- Monthly crash trend from the parsed crash date (strict MM/dd/yyyy hh:mm:ss AM|PM).
WITH t AS (
  SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS ts,
         coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS injured
  FROM crash_history
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE injured) AS BIGINT) AS injury_crashes,
       count(*) FILTER (WHERE injured) / count(*) AS injury_rate
FROM t GROUP BY 1, 2
