"""Viewer behaviour and subscription analytics for a video service, built on Apache Spark."""

__version__ = "0.1.0"
