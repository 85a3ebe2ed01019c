"""Readers for the raw tables and a versioned table store for the outputs."""
