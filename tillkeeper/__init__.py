"""Sales reporting and database maintenance for retail Parquet tables on Apache Spark."""

__version__ = "0.1.0"
