"""Tests for the address jobs."""
