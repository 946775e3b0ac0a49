"""Readers and writers for JSON files, message logs, Kafka and stored tables."""
