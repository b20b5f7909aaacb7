"""Structured Streaming jobs: the store's tables read as file streams and kept up to date."""
