-- One subscribe request per comma-separated entry of each watchlist setting.
WITH split AS (
    SELECT setting_id, string_split(symbols, ',') AS parts FROM watch_settings WHERE symbols IS NOT NULL
)
SELECT setting_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS symbol,
       CAST(json_object('type', 'subscribe', 'symbol', parts[i]) AS VARCHAR) AS request
FROM split, generate_series(1, len(parts)) AS g(i)
