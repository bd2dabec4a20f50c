"""Ready-to-run queries over a data folder.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one ``<table>.parquet`` each) and returns a DataFrame. Jobs that write
tables do so into a fresh store under the session's checkpoint folder and return the
stored result. Constants ending in ``_SQL`` state the same results in plain SQL over
views named after the tables; the tests run them in DuckDB and compare.
"""
