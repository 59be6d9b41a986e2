"""Tests for the salesmart library."""
