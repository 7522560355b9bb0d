"""Structured Streaming jobs that incrementally update tables as scraped data arrives."""
