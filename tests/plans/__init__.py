"""Tests for the core jobs."""
