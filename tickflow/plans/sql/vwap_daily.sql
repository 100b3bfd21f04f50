-- Daily volume-weighted average price per symbol.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p) AND v IS NOT NULL
)
SELECT s, day,
       CASE WHEN volume = 0 THEN NULL ELSE notional / volume END AS vwap,
       notional, volume
FROM (
    SELECT s, DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS day,
           sum(p * v) AS notional, sum(v) AS volume
    FROM usable GROUP BY 1, 2
)
