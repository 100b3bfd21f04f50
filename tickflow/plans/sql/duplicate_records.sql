-- Record contents carried by more than one trade-topic record.
SELECT value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM trade_wire
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
