"""Structured Streaming versions of the batch jobs. By default, none of them drops late-arriving rows."""
