-- Warehouse rows stored more than once (all-null rows left out).
SELECT c, p, s, t, v, count(*) AS copies
FROM trade_history
WHERE NOT (c IS NULL AND p IS NULL AND s IS NULL AND t IS NULL AND v IS NULL)
GROUP BY c, p, s, t, v
HAVING count(*) > 1
