"""Structured Streaming jobs. Each can be stopped at any time and resumed from its checkpoint."""
