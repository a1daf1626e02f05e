"""Structured Streaming jobs over Kafka-shaped records (topic, partition, offset, key, value, ts)."""
