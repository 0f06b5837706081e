"""Spark jobs that ingest, validate, model and analyse retail and telemetry data."""

__version__ = "0.1.0"
