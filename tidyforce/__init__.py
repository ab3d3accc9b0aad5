"""Cleaning, profiling and reporting for layoff and staff tables on Apache Spark."""

__version__ = "0.1.0"
