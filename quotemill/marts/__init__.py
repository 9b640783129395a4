"""Data models built on the raw table: staging, price facts, features and the coin dimension."""
