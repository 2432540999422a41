-- Readings that arrived after their window closed under a 5-second watermark.
WITH valid AS (
  SELECT * FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
), d AS (
  SELECT DISTINCT seq, segmentId, timestamp, receivedAt FROM valid
), w AS (
  SELECT *, max(timestamp) OVER (ORDER BY receivedAt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark,
         timestamp - ((timestamp % 10000) + 10000) % 10000 + 10000 AS windowEnd
  FROM d
)
SELECT seq, segmentId, timestamp, windowEnd, watermark, watermark - timestamp AS lateByMs
FROM w WHERE watermark IS NOT NULL AND windowEnd <= watermark
