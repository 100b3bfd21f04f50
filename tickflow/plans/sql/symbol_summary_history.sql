-- Tag-weighted per-symbol summary of the warehouse table.
SELECT s,
       avg(p) AS avg_price,
       sum(v) AS total_volume,
       max(t) AS latest_timestamp,
       coalesce(list_sort(list(client) FILTER (WHERE client IS NOT NULL)), []) AS clients
FROM (SELECT s, p, v, t, unnest(c) AS client FROM trade_history)
GROUP BY s
