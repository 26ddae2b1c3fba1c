"""Apache Spark analytics for prioritizing a city's service complaints by ward and category."""

__version__ = "0.1.0"
