"""Sketches and samples for low-cost approximate queries with documented error bounds."""
