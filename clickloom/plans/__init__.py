"""Jobs and reports, organized by subject area.

A report transforms input DataFrames into a DataFrame, and a table job writes to a `Warehouse`. Each has a
`query_<name>(spark, sf_dir)` entry point that runs it on the tables in a source directory. Entry points that
need to persist tables use a new warehouse in the shared scratch directory.
"""
