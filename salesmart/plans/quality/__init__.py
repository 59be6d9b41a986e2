"""Data tests, quarantine and reconciliation."""
