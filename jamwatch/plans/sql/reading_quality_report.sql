-- Per-segment data-quality counts.
SELECT segmentId, count(*) AS rows, count(DISTINCT seq) AS distinctSeq,
  count(*) FILTER (WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL AND q IS NOT NULL
                   AND v IS NOT NULL AND k IS NOT NULL AND isfinite(q) AND isfinite(v) AND isfinite(k)) AS validRows,
  count(*) FILTER (WHERE segmentId IS NULL OR grade IS NULL OR timestamp IS NULL OR q IS NULL OR v IS NULL OR k IS NULL) AS missingRows,
  count(*) FILTER (WHERE segmentId IS NOT NULL AND grade IS NOT NULL AND timestamp IS NOT NULL AND q IS NOT NULL
                   AND v IS NOT NULL AND k IS NOT NULL AND NOT (isfinite(q) AND isfinite(v) AND isfinite(k))) AS nonFiniteRows,
  count(*) FILTER (WHERE v < 0) AS negativeSpeedRows
FROM segment_readings GROUP BY segmentId
