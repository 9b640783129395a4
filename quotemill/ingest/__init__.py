"""Ingestion of landed provider responses into raw price rows, and audits of past and pending loads."""
