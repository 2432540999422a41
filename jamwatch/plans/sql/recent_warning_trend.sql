-- The last 10 minutes that had a warning.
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
), trend AS (
  SELECT windowEnd - ((windowEnd % 60000) + 60000) % 60000 AS minuteStart,
         count(*) FILTER (WHERE level = 'severe') AS severe, count(*) FILTER (WHERE level = 'risky') AS risky
  FROM valid WHERE windowEnd IS NOT NULL GROUP BY 1
)
SELECT * FROM (SELECT * FROM trend ORDER BY minuteStart DESC LIMIT 10) ORDER BY minuteStart
