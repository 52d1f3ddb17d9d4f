"""Structured Streaming jobs that keep the pitch table and its reports current."""
