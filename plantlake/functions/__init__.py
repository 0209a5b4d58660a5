"""Reusable column expressions: binary decoding, time helpers, severities."""
