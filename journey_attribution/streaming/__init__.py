"""Continuous and incremental maintenance of the attribution tables."""
