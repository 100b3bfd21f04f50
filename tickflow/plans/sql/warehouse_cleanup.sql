SELECT DISTINCT c, p, s, t, v
FROM trade_history
WHERE c IS NOT NULL OR p IS NOT NULL OR s IS NOT NULL OR t IS NOT NULL OR v IS NOT NULL
