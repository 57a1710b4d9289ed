"""Column-level helpers: JSON handling, day windows, range headers and keyword matching."""
