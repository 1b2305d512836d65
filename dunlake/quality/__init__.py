"""Data quality: audits, profiling, reconciliation and quarantine."""
