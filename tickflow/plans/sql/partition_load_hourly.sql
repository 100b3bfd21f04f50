-- Records, value bytes and offsets per topic partition and UTC hour.
SELECT topic, "partition",
       make_timestamp(CAST(floor(epoch_ms("timestamp") / 3600000.0) AS BIGINT) * 3600000 * 1000) AS hour,
       count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS value_bytes,
       min("offset") AS min_offset,
       max("offset") AS max_offset
FROM trade_wire
GROUP BY 1, 2, 3
