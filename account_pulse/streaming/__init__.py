"""Structured Streaming jobs that keep usage tables and alerts current between scoring runs."""
