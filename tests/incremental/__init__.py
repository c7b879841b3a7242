"""Tests for the incremental jobs."""
