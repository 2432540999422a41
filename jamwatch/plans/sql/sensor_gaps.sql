-- Silences of more than 30 seconds between consecutive readings of a segment.
WITH valid AS (
  SELECT * FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
), t AS (
  SELECT DISTINCT segmentId, timestamp FROM valid
), p AS (
  SELECT segmentId, lag(timestamp) OVER (PARTITION BY segmentId ORDER BY timestamp) AS gapStart, timestamp AS gapEnd FROM t
)
SELECT segmentId, gapStart, gapEnd, gapEnd - gapStart AS gapMs FROM p WHERE gapEnd - gapStart > 30000
