-- Message texts delivered more than once.
SELECT value, count(*) AS copies, min(msgOffset) AS firstOffset, max(msgOffset) AS lastOffset
FROM warning_messages WHERE value IS NOT NULL AND trim(value) <> ''
GROUP BY value HAVING count(*) >= 2
