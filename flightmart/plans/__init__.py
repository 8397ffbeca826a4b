"""Runnable jobs: each reads a folder of landed tables and returns a DataFrame."""
