"""Tests for the data quality reports."""
