-- Per segment and 10-second window: mean speed, vehicle total, earliest grade, readings.
WITH valid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart
  FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
)
SELECT segmentId, windowStart, windowStart + 10000 AS windowEnd,
       min(struct_pack(t := timestamp, g := grade)).g AS grade,
       CAST(sum(CAST(v AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avgSpeed,
       CAST(sum(CAST(q AS DECIMAL(18,6))) AS DOUBLE) / 3600 AS totalVehicles,
       count(*) AS readings
FROM valid
GROUP BY segmentId, windowStart
