-- The ten symbols with the largest notional per day.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p) AND v IS NOT NULL
),
per_day AS (
    SELECT DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS day, s, sum(p * v) AS notional
    FROM usable GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, s, notional
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY notional DESC, s ASC) AS rank FROM per_day)
WHERE rank <= 10
