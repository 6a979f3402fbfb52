"""Ingest the CSV sources into catalog tables."""
