-- Notional by day, venue and security type with subtotals and a grand total.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p) AND v IS NOT NULL
),
joined AS (
    SELECT DATE '1970-01-01' + CAST(floor(u.t / 86400000.0) AS INTEGER) AS day,
           l.venue, l.security_type, u.p * u.v AS notional
    FROM usable AS u LEFT JOIN listings AS l ON u.s = l.symbol
)
SELECT CAST(CASE grouping(day, venue, security_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       day, venue, security_type, sum(notional) AS notional, count(*) AS trades
FROM joined
GROUP BY ROLLUP (day, venue, security_type)
