-- Readings whose sent attributes disagree with the catalogue.
SELECT * FROM (
  SELECT r.seq, r.segmentId, coalesce(r.grade <> c.grade, false) AS gradeDiffers,
         coalesce(r.vFree <> c.vFree, false) AS vFreeDiffers, coalesce(r.kJam <> c.kJam, false) AS kJamDiffers
  FROM segment_readings r JOIN road_segments c ON r.segmentId = c.segmentId
) WHERE gradeDiffers OR vFreeDiffers OR kJamDiffers
