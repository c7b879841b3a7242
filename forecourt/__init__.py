"""Forecourt: Spark jobs for a vehicle dealership's data warehouse."""

__version__ = "0.1.0"
