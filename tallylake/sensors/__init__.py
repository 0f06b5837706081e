"""Sensor telemetry: the message format and batch analytics over the message log."""
