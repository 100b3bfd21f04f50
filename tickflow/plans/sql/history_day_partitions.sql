-- Warehouse rows with the UTC date of their trade time.
SELECT c, p, s, t, v, DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS trade_date
FROM trade_history
