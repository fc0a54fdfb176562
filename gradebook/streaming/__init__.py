"""Structured Streaming jobs over the grade submission and correction feeds."""
