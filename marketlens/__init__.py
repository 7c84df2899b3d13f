"""marketlens: marketplace analytics on Spark.

Reports on where buyers and sellers are, which categories each city buys,
which categories no local seller offers, how orders are paid and how
categories are reviewed, plus a product-category classifier built with
``pyspark.ml``.  Every query is a function that takes a ``SparkSession`` and
either a folder of Parquet tables or a :class:`~marketlens.sources.tables.Marketplace`
bundle, and returns a lazy ``DataFrame``.
"""

from marketlens.sources.tables import Marketplace, marketplace

__all__ = ["Marketplace", "marketplace"]
