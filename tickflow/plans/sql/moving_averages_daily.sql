WITH RECURSIVE bars AS (
    SELECT s, day, arg_max(p, (t, p)) AS close, row_number() OVER (PARTITION BY s ORDER BY day) AS n
    FROM (
        SELECT s, p, t, CAST(make_timestamp(t * 1000) AS DATE) AS day
        FROM trade_history
        WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
    )
    GROUP BY s, day
), averages AS (
    SELECT s, n, close AS ema_10 FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.s, bars.n, bars.close * 2 / 11 + averages.ema_10 * 9 / 11
    FROM averages JOIN bars ON bars.s = averages.s AND bars.n = averages.n + 1
)
SELECT
    s,
    day,
    close,
    CASE WHEN n >= 10 THEN avg(close) OVER (PARTITION BY s ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
    ema_10
FROM bars JOIN averages USING (s, n)
