"""Structured Streaming jobs that process feed files and logins as they arrive."""
