-- Per top-level key: all records, records with a non-null value, and coverage.
WITH r AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS b FROM feed_responses WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), e AS (
  SELECT response_id, fetched_at, CAST(g.i - 1 AS INTEGER) AS position, json_extract(b, '$[' || (g.i - 1) || ']') AS rec
  FROM r, generate_series(1, CAST(json_array_length(b) AS BIGINT)) AS g(i)
), o AS (
  SELECT * FROM e WHERE json_type(rec) = 'OBJECT'
),
k AS (SELECT rec, unnest(json_keys(rec)) AS field FROM o)
SELECT field, CAST((SELECT count(*) FROM o) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE json_type(rec, '$."' || field || '"') <> 'NULL') AS BIGINT) AS present,
       count(*) FILTER (WHERE json_type(rec, '$."' || field || '"') <> 'NULL') / (SELECT count(*) FROM o) AS coverage
FROM k GROUP BY 1
