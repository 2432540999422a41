-- Segment ids absent from the catalogue, with volume and time range.
SELECT segmentId, count(*) AS rows, min(timestamp) AS firstTimestamp, max(timestamp) AS lastTimestamp
FROM segment_readings WHERE segmentId IS NOT NULL AND segmentId NOT IN (SELECT segmentId FROM road_segments)
GROUP BY segmentId
