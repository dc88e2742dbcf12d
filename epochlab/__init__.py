"""Curate glance annotations and vehicle telemetry from a driving study with Apache Spark."""

__version__ = "0.1.0"
