"""Whole queries and jobs: each reads stored tables from a folder and returns a DataFrame."""
