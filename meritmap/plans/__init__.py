"""Whole jobs composed from the operators: enrichment runs and incremental runs."""
