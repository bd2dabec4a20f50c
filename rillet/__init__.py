"""rillet: Spark jobs that turn raw trip, incident, rental, image, spreadsheet and
run-history data into features, summary tables and models.

Every operator is a function from DataFrames to DataFrames built on Spark SQL and
Spark ML; the jobs in :mod:`rillet.plans` and :mod:`rillet.streaming` chain them and
write keyed, partitioned tables through :mod:`rillet.store`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
