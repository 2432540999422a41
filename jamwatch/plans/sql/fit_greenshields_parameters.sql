-- Least-squares speed-density line per catalogue segment.
WITH valid AS (
  SELECT * FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
), f AS (
  SELECT segmentId, count(*) AS readings, min(k) AS kmin, max(k) AS kmax,
         regr_intercept(v, k) AS a, regr_slope(v, k) AS b, regr_r2(v, k) AS r2
  FROM valid WHERE k > 0 GROUP BY segmentId
)
SELECT f.segmentId, readings, a AS vFreeFit, CASE WHEN b < 0 THEN -a / b END AS kJamFit, r2, c.vFree, c.kJam
FROM f JOIN road_segments c ON f.segmentId = c.segmentId
WHERE readings >= 30 AND kmin < kmax
