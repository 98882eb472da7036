"""Job orchestration: the end-to-end pipeline from Kafka and the periodic refresh."""
