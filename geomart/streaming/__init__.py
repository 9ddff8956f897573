"""Structured Streaming jobs over the exchange log as it arrives."""
