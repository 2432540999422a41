-- Greenshields model speed and flow from density, with gaps to the sensor.
SELECT r.seq, r.segmentId, r.k, c.vFree * (1 - r.k / c.kJam) AS vModel,
       c.vFree * (1 - r.k / c.kJam) * r.k AS qModel, r.v - c.vFree * (1 - r.k / c.kJam) AS vGap,
       r.q - c.vFree * (1 - r.k / c.kJam) * r.k AS qGap
FROM segment_readings r JOIN road_segments c ON r.segmentId = c.segmentId
WHERE r.segmentId IS NOT NULL AND r.k IS NOT NULL AND isfinite(r.k)
