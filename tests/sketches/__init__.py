"""Tests for the approximate query jobs."""
