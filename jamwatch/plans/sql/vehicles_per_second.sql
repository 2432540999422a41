-- Each valid reading's flow as vehicles per second.
SELECT seq, segmentId, timestamp, q / 3600.0 AS vehicles FROM segment_readings
WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
  AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
  AND isfinite(q) AND isfinite(v) AND isfinite(k)
