"""Predefined queries over a directory of the standard tables, each with the signature ``(spark, data_dir)``.

Each query cleans the bronze tables it needs on the fly and writes any tables it creates to scratch space.
Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference implementation,
written for clarity rather than performance. The tests compare the query's output against it.
"""
