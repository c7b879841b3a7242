"""Tests for the identity resolution jobs."""
