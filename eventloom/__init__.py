"""Product analytics and experiment analysis over an event log, on Apache Spark."""

__version__ = "0.1.0"
