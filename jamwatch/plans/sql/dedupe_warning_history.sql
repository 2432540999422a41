-- Stored warnings without re-inserted copies, first insert kept.
SELECT id, segment_id, grade, avg_speed, total_vehicles, window_start, window_end, level, warning_time FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, grade, avg_speed, total_vehicles, window_start, window_end, level ORDER BY id) AS rn
  FROM warning_history
) WHERE rn = 1
