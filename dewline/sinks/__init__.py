"""Idempotent sinks for Parquet tables, export files and job reports."""
