"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its report as a DataFrame.

Constants ending in ``_SQL`` state, in DuckDB SQL over the same tables, what
the neighbouring job returns; the test suite compares the two.
"""
