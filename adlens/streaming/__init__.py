"""Structured Streaming versions of the log reports and profiles."""
