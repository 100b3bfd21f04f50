WITH usable AS (
    SELECT s, p, v, CAST(make_timestamp(t * 1000) AS DATE) AS day
    FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL AND NOT isnan(p) AND NOT isnan(v)
), quotes AS (
    SELECT day, regexp_extract(s, ':([^:]*)_USD$', 1) AS currency, p AS rate
    FROM usable JOIN listings ON symbol = s
    WHERE p > 0 AND s LIKE '%\_USD' ESCAPE '\'
    UNION ALL
    SELECT day, regexp_extract(s, ':USD_([^:]*)$', 1), 1 / p
    FROM usable JOIN listings ON symbol = s
    WHERE p > 0 AND s LIKE '%:USD\_%' ESCAPE '\'
), rates AS (
    SELECT day, currency, avg(rate) AS rate FROM quotes WHERE currency <> '' GROUP BY day, currency
), daily AS (
    SELECT s, day, any_value(listings.currency) AS currency, sum(p * v) AS notional
    FROM usable LEFT JOIN listings ON symbol = s
    GROUP BY s, day
), priced AS (
    SELECT daily.*, CASE WHEN currency = 'USD' THEN 1 ELSE rate END AS usd_rate
    FROM daily LEFT JOIN rates USING (day, currency)
)
SELECT s, day, currency, notional, usd_rate, notional * usd_rate AS notional_usd FROM priced
