"""Readers: raw log lines, the typed log, dictionaries and side tables."""
