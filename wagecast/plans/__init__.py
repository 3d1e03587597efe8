"""Queries and jobs: each function takes (spark, data_dir) and wires tables to operators."""
