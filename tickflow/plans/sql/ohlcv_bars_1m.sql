-- One-minute OHLCV bars per symbol over usable warehouse trades.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
)
SELECT s,
       make_timestamp(CAST(floor(t / 60000.0) AS BIGINT) * 60000 * 1000) AS minute_start,
       first(p ORDER BY t ASC, p ASC) AS open,
       max(p) AS high,
       min(p) AS low,
       first(p ORDER BY t DESC, p DESC) AS close,
       sum(v) AS volume,
       count(*) AS trades
FROM usable
GROUP BY 1, 2
