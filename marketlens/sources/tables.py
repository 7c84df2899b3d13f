"""The seven marketplace tables as one lazily loaded bundle.

A :class:`Marketplace` holds ``buyers``, ``purchases``, ``order_lines``,
``payments``, ``reviews``, ``products`` and ``merchants``.  Tables are read on
first use from ``<folder>/<table>.parquet`` (a file or a folder of part
files) or, when that does not exist, from the folder ``<folder>/<table>``;
or they are supplied directly as DataFrames, for example after reading the CSV
export (:mod:`marketlens.sources.csv`).  Nothing is read until a query runs,
so Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES: tuple[str, ...] = (
    "buyers", "purchases", "order_lines", "payments", "reviews", "products", "merchants",
)

# The seven product attributes, named as the source feed spells them.
PRODUCT_ATTRIBUTES: tuple[str, ...] = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


class Marketplace:
    """Lazy bundle of the marketplace tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 file_format: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.file_format = file_format
        self._frames: dict[str, DataFrame] = dict(frames or {})
        unknown = set(self._frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise ValueError(f"unknown table {name!r}")
        if name not in self._frames:
            if self.folder is None:
                raise ValueError(f"table {name!r} was neither given nor has a folder")
            self._frames[name] = self._read(name)[1]
        return self._frames[name]

    def _read(self, name: str) -> tuple[str, DataFrame]:
        suffixed = f"{self.folder}/{name}.{self.file_format}"
        try:
            return suffixed, self.spark.read.format(self.file_format).load(suffixed)
        except AnalysisException:
            plain = f"{self.folder}/{name}"
            return plain, self.spark.read.format(self.file_format).load(plain)

    def path(self, name: str) -> str:
        """Location of a table on storage (needed by streaming readers)."""
        if self.folder is None:
            raise ValueError("this bundle was built from DataFrames, not a folder")
        return self._read(name)[0]

    @property
    def buyers(self) -> DataFrame:
        return self.table("buyers")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")


Source = Union[str, Marketplace]


def marketplace(spark: SparkSession, source: Source) -> Marketplace:
    """Return ``source`` as a :class:`Marketplace` (a folder path is wrapped)."""
    if isinstance(source, Marketplace):
        return source
    return Marketplace(spark, str(source))
