"""Structured Streaming jobs: file ingestion, change-feed apply and live standings."""
