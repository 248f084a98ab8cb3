"""Column-level functions: JSON decoding, request keys, rounding and buckets."""
