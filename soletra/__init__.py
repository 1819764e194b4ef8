"""Soletra: Spark pipelines for child literacy indicators, from raw files and events to reports and models."""

__version__ = "0.1.0"
