"""Kerbside: a PySpark data warehouse for taxi trips, weather and air quality."""

__version__ = "0.1.0"
