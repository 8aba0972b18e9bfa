"""Independent DuckDB reference SQL that the tests compare with each query's results.

Each constant is named after its query and expects the raw datasets as views of the same name.
"""
