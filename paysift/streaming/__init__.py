"""Structured Streaming jobs over the payment message topic and the click log."""
