-- Stored history upserted with the topic, one row per segment window.
WITH m AS (
  SELECT msgOffset, brokerTime, trim(value) AS j FROM warning_messages
  WHERE value IS NOT NULL AND trim(value) <> '' AND json_valid(trim(value))
), p AS (
  SELECT * FROM m WHERE json_exists(j, '$.segmentId') AND json_exists(j, '$.grade') AND json_exists(j, '$.avgSpeed') AND json_exists(j, '$.totalVehicles') AND json_exists(j, '$.windowStart') AND json_exists(j, '$.windowEnd') AND json_exists(j, '$.level')
), valid AS (
  SELECT msgOffset, brokerTime,
    CASE WHEN json_type(j, '$.segmentId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.segmentId') AS BIGINT) END AS segmentId,
    CASE WHEN json_type(j, '$.grade') = 'VARCHAR' THEN json_extract_string(j, '$.grade') END AS grade,
    CASE WHEN json_type(j, '$.avgSpeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.avgSpeed') AS DOUBLE) END AS avgSpeed,
    CASE WHEN json_type(j, '$.totalVehicles') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.totalVehicles') AS DOUBLE) END AS totalVehicles,
    CASE WHEN json_type(j, '$.windowStart') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.windowStart') AS BIGINT) END AS windowStart,
    CASE WHEN json_type(j, '$.windowEnd') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.windowEnd') AS BIGINT) END AS windowEnd,
    CASE WHEN json_type(j, '$.level') = 'VARCHAR' THEN json_extract_string(j, '$.level') END AS level,
    CASE WHEN json_type(j, '$.timestamp') <> 'NULL' THEN json_extract_string(j, '$.timestamp') END AS timestamp
  FROM p
), cand AS (
  SELECT msgOffset, segmentId AS segment_id, grade,
         TRY_CAST(avgSpeed AS DECIMAL(10,2)) AS avg_speed, TRY_CAST(totalVehicles AS DECIMAL(10,2)) AS total_vehicles,
         windowStart AS window_start, windowEnd AS window_end, level,
         CASE WHEN segmentId IS NULL THEN 'segment_id null'
              WHEN grade IS NULL THEN 'grade null'
              WHEN length(grade) > 20 THEN 'grade too long'
              WHEN length(level) > 20 THEN 'level too long'
              WHEN avgSpeed IS NOT NULL AND TRY_CAST(avgSpeed AS DECIMAL(10,2)) IS NULL THEN 'avg_speed out of range'
              WHEN totalVehicles IS NOT NULL AND TRY_CAST(totalVehicles AS DECIMAL(10,2)) IS NULL THEN 'total_vehicles out of range'
         END AS reason
  FROM valid
), rows AS (
  SELECT msgOffset, segment_id, grade, avg_speed, total_vehicles, window_start, window_end, level FROM cand WHERE reason IS NULL
), u AS (
  SELECT 0 AS pref, id AS ord, segment_id, window_start, window_end, grade, avg_speed, total_vehicles, level, 'history' AS source FROM warning_history
  UNION ALL
  SELECT 1, msgOffset, segment_id, window_start, window_end, grade, avg_speed, total_vehicles, level, 'topic' FROM rows
)
SELECT segment_id, window_start, window_end, grade, avg_speed, total_vehicles, level, source FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, window_start, window_end ORDER BY pref, ord) AS rn FROM u
) WHERE rn = 1
