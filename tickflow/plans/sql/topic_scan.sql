-- Trade-topic records with Kafka's columns.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM trade_wire
