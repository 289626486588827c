"""Structured Streaming services. Each keeps a checkpoint and can be restarted at any point."""
