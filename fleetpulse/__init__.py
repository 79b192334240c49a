"""Vehicle telemetry analytics on Spark: daily health scores and monthly driving habits."""

__version__ = "0.1.0"
