-- Crash ids held by more than one row, with copies and distinct row versions.
WITH v AS (SELECT DISTINCT * FROM crash_history)
SELECT h.crash_record_id, CAST(h.copies AS BIGINT) AS copies, CAST(v.versions AS BIGINT) AS versions
FROM (SELECT crash_record_id, count(*) AS copies FROM crash_history GROUP BY 1 HAVING count(*) > 1) h
JOIN (SELECT crash_record_id, count(*) AS versions FROM v GROUP BY 1) v USING (crash_record_id)
