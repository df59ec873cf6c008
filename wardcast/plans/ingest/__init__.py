"""Ingestion and export: CSV extracts and deliveries, staging, views and tables."""
