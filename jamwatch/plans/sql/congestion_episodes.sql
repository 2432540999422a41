-- Back-to-back warning windows merged into episodes.
WITH valid AS (
  SELECT *, timestamp - ((timestamp % 10000) + 10000) % 10000 AS windowStart
  FROM segment_readings
  WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL
    AND q IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL
    AND isfinite(q) AND isfinite(v) AND isfinite(k)
), w AS (
  SELECT segmentId, windowStart, windowStart + 10000 AS windowEnd,
         min(struct_pack(t := timestamp, g := grade)).g AS grade,
         sum(CAST(v AS DECIMAL(18,6))) AS s, sum(CAST(q AS DECIMAL(18,6))) AS f, count(*) AS n
  FROM valid GROUP BY segmentId, windowStart
), p AS (
  SELECT *, lag(windowEnd) OVER (PARTITION BY segmentId ORDER BY windowStart) AS pe,
            lag(s) OVER (PARTITION BY segmentId ORDER BY windowStart) AS ps,
            lag(n) OVER (PARTITION BY segmentId ORDER BY windowStart) AS pn
  FROM w
), g AS (
  SELECT segmentId, windowStart, windowEnd, grade,
         CAST(s AS DOUBLE) / n AS avgSpeed, CAST(f AS DOUBLE) / 3600 AS totalVehicles,
         pe AS prevWindowEnd,
         CASE WHEN windowStart - pe <= 10000 THEN CAST(ps AS DOUBLE) / pn END AS prevSpeed,
         CASE
           WHEN s < 20 * n AND f > 5 * 3600 THEN 'severe'
           WHEN s < 30 * n AND f > 10 * 3600 THEN 'severe'
           WHEN s < 30 * n AND f > 5 * 3600 THEN 'risky'
           WHEN windowStart - pe <= 10000 AND ps > 30 * pn AND s * pn * 10 < 7 * ps * n
                AND s > 20 * n AND f > 5 * 3600 THEN 'risky'
           ELSE 'normal' END AS level,
         (windowStart - pe <= 10000 AND ps > 30 * pn AND s * pn * 10 < 7 * ps * n
                AND s > 20 * n AND f > 5 * 3600) AS dropRule,
         (s < 30 * n AND f > 5 * 3600) AS slowRule
  FROM p
), warn AS (
  SELECT * FROM g WHERE level <> 'normal'
), marked AS (
  SELECT *, CASE WHEN lag(windowEnd) OVER (PARTITION BY segmentId ORDER BY windowStart) = windowStart THEN 0 ELSE 1 END AS isNew
  FROM warn
), ep AS (
  SELECT *, sum(isNew) OVER (PARTITION BY segmentId ORDER BY windowStart ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT segmentId, min(windowStart) AS episodeStart, max(windowEnd) AS episodeEnd, count(*) AS windows,
       count(*) FILTER (WHERE level = 'severe') AS severeWindows, min(avgSpeed) AS minSpeed, max(totalVehicles) AS maxVehicles
FROM ep GROUP BY segmentId, episode
