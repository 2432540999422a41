-- Stored warnings per segment and level.
SELECT segment_id, level, count(*) AS rows, min(window_start) AS firstWindowStart, max(window_end) AS lastWindowEnd,
       CAST(sum(avg_speed) AS DOUBLE) / count(avg_speed) AS meanSpeed
FROM warning_history GROUP BY segment_id, level
