"""Tests for address file ingestion."""
