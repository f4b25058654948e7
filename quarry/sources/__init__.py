"""Readers: document collections, text lines, JDBC key ranges, literal pairs, series."""
