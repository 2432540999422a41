-- Every reading with the catalogue's road attributes.
SELECT r.seq, r.segmentId, r.grade, c.grade AS catalogueGrade, c.vFree AS catalogueVFree, c.kJam AS catalogueKJam
FROM segment_readings r LEFT JOIN road_segments c ON r.segmentId = c.segmentId
