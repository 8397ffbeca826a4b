"""Warehouse builders, analytics, search, quality audits and profiling."""
