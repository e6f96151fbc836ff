"""Demand forecasting: predict hourly trip counts per county from time and weather features."""
