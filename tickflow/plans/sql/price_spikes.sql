-- Trades whose price moved more than 20% from the symbol's previous trade.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
),
returns AS (
    SELECT s, t, p, prev_p,
           CASE WHEN prev_p IS NULL OR prev_p = 0 THEN NULL ELSE p / prev_p - 1 END AS ret
    FROM (SELECT s, t, p, lag(p) OVER (PARTITION BY s ORDER BY t, p) AS prev_p FROM usable)
)
SELECT * FROM returns WHERE ret IS NOT NULL AND abs(ret) > 0.2
