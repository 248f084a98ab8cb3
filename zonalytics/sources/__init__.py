"""Readers for the input tables, the zone catalog and file-backed topics."""
