-- Every listed symbol's last usable price at each whole hour mark.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
),
span AS (
    SELECT CAST(ceil(min(t) / 3600000.0) AS BIGINT) * 3600000 AS lo,
           CAST(ceil(max(t) / 3600000.0) AS BIGINT) * 3600000 AS hi
    FROM usable
),
marks AS (SELECT m.generate_series AS mark FROM span, generate_series(span.lo, span.hi, 3600000) AS m),
grid AS (SELECT symbol, mark FROM listings, marks),
last_at AS (SELECT s, t, max(p) AS p FROM usable GROUP BY s, t)
SELECT g.symbol, make_timestamp(g.mark * 1000) AS at, x.p AS price, x.t AS price_t
FROM grid AS g ASOF LEFT JOIN last_at AS x ON g.symbol = x.s AND g.mark >= x.t
