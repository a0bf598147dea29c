"""ledgerwatch: transaction-risk analytics on Apache Spark.

The package validates mobile-money payment records and loads them into a star
schema, answers OLAP questions over it, checks data quality, trains and
evaluates a fraud decision tree, clusters behaviour, mines association rules
and monitors scored transactions for model drift.  Every operator is a function
from DataFrames to DataFrames; jobs that read tables take the folder holding
them as an argument.
"""

from ledgerwatch.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
