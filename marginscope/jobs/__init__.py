"""Batch job entry points with a caller-specified source and target."""
