"""Relational operators over DataFrames: staging, mapping, resolution, marts,
screening, universes, prices, data quality and profiling."""
