"""Ingestion from the landing area into bronze, and bronze table maintenance."""
