"""Joins of documents with a list of few ids that don't move all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of the bitmap of ids: 8 MB at any number of them.
BITS = 1 << 26


def _parted(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose doc_id may be among `ids`, and those whose doc_id surely isn't.

    Hashes of the ids are bits of a bitmap, which goes to every task in pieces.
    """

    def bit(number):
        return number(F.pmod(F.xxhash64("doc_id"), F.lit(BITS)) + 1)

    bits = ids.groupBy(bit(F.bitmap_bucket_number).alias("_piece")).agg(
        F.bitmap_construct_agg(bit(F.bitmap_bit_position)).alias("_bits"))
    place = bit(F.bitmap_bit_position).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = docs.withColumn("_piece", bit(F.bitmap_bucket_number)).join(F.broadcast(bits), "_piece", "left")
    listed = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return known.where(listed).select(docs.columns), known.where(~listed).select(docs.columns)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Inner join on doc_id that shuffles little more than the documents it finds.

    `ids` is read twice, so it should be stored.
    """
    return _parted(docs, ids)[0].join(ids, "doc_id")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among `ids`; little more than the others is shuffled.

    `ids` is read more than once, so it should be stored.
    """
    maybe, others = _parted(docs, ids)
    return others.unionByName(maybe.join(ids, "doc_id", "left_anti"))
