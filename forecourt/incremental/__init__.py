"""Incrementally update stored clean tables and marts from a batch, without a full rebuild.

Each update is atomic and records the batch in the same commit. This makes updates idempotent:
a redelivered batch is a no-op and reports no changes.
"""
