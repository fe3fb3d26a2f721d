"""Inputs: message topics (Kafka or a replayable table), the collector access
log, and the database change feed."""
