-- Catalogue segments with no valid reading.
WITH valid AS (
  SELECT * FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
)
SELECT segmentId, grade, vFree, kJam FROM road_segments
WHERE segmentId NOT IN (SELECT segmentId FROM valid)
