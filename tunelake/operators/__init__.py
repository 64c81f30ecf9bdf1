"""Relational building blocks used by the jobs: arrival order, merges, dense keys, top-k,
quality checks, table layouts and approximate summaries."""
