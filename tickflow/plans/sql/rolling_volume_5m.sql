-- Volume and trades per symbol over five-minute windows sliding by one minute.
WITH usable AS (
    SELECT * FROM trade_history
    WHERE s IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND NOT isnan(p)
),
minutes AS (
    SELECT s, CAST(floor(t / 60000.0) AS BIGINT) * 60000 AS minute, sum(v) AS v, count(*) AS n
    FROM usable GROUP BY 1, 2
),
fanned AS (
    SELECT s, minute - k.range * 60000 AS start, v, n FROM minutes, range(5) AS k
)
SELECT s,
       make_timestamp(start * 1000) AS window_start,
       make_timestamp((start + 300000) * 1000) AS window_end,
       sum(v) AS volume,
       sum(n) AS trades
FROM fanned
GROUP BY s, start
