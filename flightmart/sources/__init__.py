"""Readers and writers at the edges: landed tables, CSV text, JSON payloads, sinks."""
