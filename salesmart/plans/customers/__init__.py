"""Customer value and activity reports."""
