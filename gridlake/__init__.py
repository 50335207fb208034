"""An incremental lakehouse for motor-racing data, built on stock Apache Spark."""

__version__ = "0.1.0"
