"""Readers of the posting tables, landed board responses and JSONL feeds, and the writable store."""
