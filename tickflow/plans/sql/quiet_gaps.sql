-- Stretches of more than five minutes without a trade, per symbol.
WITH times AS (
    SELECT DISTINCT s, t FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
)
SELECT s, prev_t AS gap_start, t AS gap_end, t - prev_t AS gap_ms
FROM (SELECT s, t, lag(t) OVER (PARTITION BY s ORDER BY t) AS prev_t FROM times)
WHERE t - prev_t > 300000
