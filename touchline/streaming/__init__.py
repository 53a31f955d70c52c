"""Structured Streaming jobs that keep attribution and traffic tables current."""
