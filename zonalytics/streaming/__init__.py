"""Structured Streaming jobs over file-backed or Kafka topics."""
