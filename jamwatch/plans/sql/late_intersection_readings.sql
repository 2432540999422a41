-- Intersection readings that arrived after their window closed under a 5-second watermark.
WITH valid AS (
  SELECT * FROM intersection_readings
  WHERE intersectionId IS NOT NULL AND avgSpeed IS NOT NULL AND vehicleCount IS NOT NULL
    AND timestamp IS NOT NULL AND isfinite(avgSpeed)
), d AS (
  SELECT DISTINCT seq, intersectionId, timestamp, receivedAt FROM valid
), w AS (
  SELECT *, max(timestamp) OVER (ORDER BY receivedAt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark,
         timestamp - ((timestamp % 10000) + 10000) % 10000 + 10000 AS windowEnd
  FROM d
)
SELECT seq, intersectionId, timestamp, windowEnd, watermark, watermark - timestamp AS lateByMs
FROM w WHERE watermark IS NOT NULL AND windowEnd <= watermark
