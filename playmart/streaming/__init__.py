"""Structured Streaming jobs over the listening log and the raw log drops."""
