"""Tests for the sources and sinks."""
