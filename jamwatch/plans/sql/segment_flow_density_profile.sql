-- Speed, flow and density of valid readings by catalogue grade and 10-unit density band.
SELECT c.grade, floor(r.k / 10.0) * 10.0 AS densityBand, count(*) AS readings,
       avg(r.v) AS meanSpeed, avg(r.q) AS meanFlow, avg(r.k) AS meanDensity
FROM segment_readings r JOIN road_segments c ON r.segmentId = c.segmentId
WHERE r.segmentId IS NOT NULL AND r.grade IS NOT NULL AND r.timestamp IS NOT NULL
  AND r.q IS NOT NULL AND r.v IS NOT NULL AND r.k IS NOT NULL
  AND isfinite(r.q) AND isfinite(r.v) AND isfinite(r.k)
GROUP BY 1, 2
