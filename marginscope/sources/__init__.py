"""Readers and writers for files, databases, versioned tables and scratch storage."""
