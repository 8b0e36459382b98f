"""Readers and writers: stored tables, broker topics, files, the threat store and index."""
