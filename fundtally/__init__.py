"""Fund holdings on Spark: report loading, price reconciliation, rankings and batch dependencies."""

__version__ = "0.1.0"
