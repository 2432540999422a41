-- First arrival of each intersection-reading payload.
SELECT seq, intersectionId, avgSpeed, vehicleCount, timestamp, receivedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY intersectionId, avgSpeed, vehicleCount, timestamp ORDER BY seq) AS rn
  FROM intersection_readings
) WHERE rn = 1
