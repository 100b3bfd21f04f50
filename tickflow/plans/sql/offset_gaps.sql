-- Missing offset ranges between consecutive offsets of each topic partition.
WITH offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM trade_wire),
ordered AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM offsets
)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing
FROM ordered
WHERE "offset" - prev > 1
