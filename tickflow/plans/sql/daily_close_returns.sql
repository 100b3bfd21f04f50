-- Daily close per symbol and its return from the previous bar day's close.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
),
bars AS (
    SELECT s, DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS day,
           first(p ORDER BY t DESC, p DESC) AS close
    FROM usable GROUP BY 1, 2
)
SELECT s, day, close, prev_close,
       CASE WHEN prev_close IS NULL OR prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret
FROM (SELECT *, lag(close) OVER (PARTITION BY s ORDER BY day) AS prev_close FROM bars)
