"""DataFrame transformations for analyzing posts."""
