"""Discover, validate, load and archive daily address files."""
