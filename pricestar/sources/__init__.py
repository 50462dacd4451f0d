"""Readers and writers: the raw feed, CSV text and warehouse storage."""
