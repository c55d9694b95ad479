"""Spark jobs for a bike-share trip duration prediction service."""

__version__ = "0.1.0"
