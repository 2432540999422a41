-- Stored warnings per UTC insert day and level.
SELECT CAST(warning_time AS DATE) AS day, level, count(*) AS rows, count(DISTINCT segment_id) AS segments
FROM warning_history GROUP BY 1, 2
