"""Batch and streaming analytics for a fleet of temperature and humidity sensors, on Spark."""
