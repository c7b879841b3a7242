"""Tests for the business reports."""
