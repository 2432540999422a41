-- Segment windows with more valid readings than seconds.
WITH valid AS (
  SELECT * FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
)
SELECT segmentId, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart, count(*) AS readings,
       count(DISTINCT seq) AS distinctSeq, count(DISTINCT timestamp) AS distinctTimestamps
FROM valid GROUP BY 1, 2 HAVING count(*) > 10
