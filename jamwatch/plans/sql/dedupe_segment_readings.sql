-- First arrival of each segment-reading payload.
SELECT seq, segmentId, grade, q, v, k, timestamp, vFree, kJam, receivedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY segmentId, grade, q, v, k, timestamp, vFree, kJam ORDER BY seq) AS rn
  FROM segment_readings
) WHERE rn = 1
