"""Composed jobs: the derived tables, full rebuilds and reports."""
