-- Seeded 80/20 split: a row trains when md5('12345:' || crash id) starts below cccccccd (hex).
SELECT crash_record_id,
       substr(md5('12345:' || crash_record_id), 1, 8) < 'cccccccd' AS is_train
FROM crash_history
WHERE floor(TRY_CAST(trim(posted_speed_limit) AS DOUBLE) / 10) IS NOT NULL
