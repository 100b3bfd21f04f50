-- Symbols dense-ranked by usable warehouse trades.
SELECT s, trades, CAST(dense_rank() OVER (ORDER BY trades DESC) AS INTEGER) AS rank
FROM (
    SELECT s, count(*) AS trades FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
    GROUP BY s
)
