"""Structured Streaming jobs over the SDK device feed."""
