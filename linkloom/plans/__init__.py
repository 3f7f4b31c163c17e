"""Batch jobs that take storage locations, modify stored data and report their results."""
