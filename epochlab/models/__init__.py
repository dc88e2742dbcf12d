"""Statistical models for annotations and telemetry. Fitting a model triggers Spark jobs."""
