"""Data quality: declarative checks, severity gating, freshness checks, quarantine and anomaly reports."""
