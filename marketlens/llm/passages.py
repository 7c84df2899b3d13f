"""Finds the parts of documents where a passage of a given length may recur.

Every window of `length` elements (bytes or words) is filed under its anchor:
the smallest hash of the short grams inside it. Equal windows have equal
anchors, so a passage can only recur where an anchor does, and neighbouring
windows mostly share theirs: a document becomes a few segments, runs of windows
with one anchor. Only segments whose anchor occurs again, in another segment or
further on in the same one, go on with their text to the operator that decides
which windows really recur.

Grams that many documents hold rank last as anchors. A common line then never
gathers its documents at one anchor: windows that also hold anything rarer are
filed under that. Windows of nothing but common grams come from passages or
copies that very many documents share; equal segments of this kind are spread
over `SPREAD` places, and each place passes on one representative.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text import SpanHasher, chunks, mix, ranges, sliding_min, whole_partition

#: A gram is common when it occurs at least this often per document on average.
COMMON_SHARE = 0.005
#: Fewer occurrences than this never make a gram common.
COMMON_LEAST = 50
#: Counts of grams are kept in so many buckets, whatever the size of the corpus.
BUCKET_BITS = 22
#: Places over which equal segments of common grams are spread.
SPREAD = 64

_TOP = np.uint64(1 << 63)

#: (bytes, text offsets) -> (elements, offsets of each text's elements)
Sequence = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def gram_buckets(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def common_grams(docs: DataFrame, sequence: Sequence, gram: int,
                 share: float = COMMON_SHARE, least: int = COMMON_LEAST) -> np.ndarray:
    """Packed bitmap of the hash buckets whose grams occur in many documents.

    Counts cover every gram of every text. The driver gets the common buckets
    alone, at most 2**BUCKET_BITS, and the bitmap has 512 KB at any corpus size. It only steers how work is
    spread; a bucket that is missed or shared by chance changes no result.
    """
    size = 1 << BUCKET_BITS
    often_enough = max(least, docs.count() * share)

    def count(batches):
        counts, rows = np.zeros(size, np.uint32), 0
        for part, data, offsets in chunks(batches):
            rows += part.num_rows
            values, _ = sequence(data, offsets)
            if len(values) >= gram:
                np.add.at(counts, gram_buckets(SpanHasher(values).windows(gram)), np.uint32(1))
        often = np.flatnonzero(counts >= max(min(4, least), rows * share / 2))
        yield pa.record_batch({"bucket": often, "n": counts[often].astype(np.int64)})

    often = (docs.select("text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= often_enough).select("bucket").toPandas())
    bitmap = np.zeros(size, bool)
    bitmap[often.bucket.to_numpy(np.int64)] = True
    return np.packbits(bitmap)


def cut(values: np.ndarray, offsets: np.ndarray, length: int, gram: int,
        common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of the texts: first element, end, anchor, digest of the content, cyclic.

    `common` is the packed bitmap of common grams.
    The digest is 0 unless the segment consists of common grams only. A segment
    is cyclic if its anchor occurs in it twice or more, as in a line said several
    times in a row: only then can one of its windows recur within it.
    """
    if len(values) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    hasher = SpanHasher(values)
    grams = hasher.windows(gram)
    bucket = gram_buckets(grams)
    bits = common[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1
    rank = (grams >> np.uint64(1)) | (bits.astype(np.uint64) << np.uint64(63))
    width = length - gram + 1
    anchors = sliding_min(rank, width)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = text[:len(anchors)] == text[length - 1:]
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | ~inside[:-1] | ~inside[1:]
    first = np.flatnonzero(new[:-1] & inside)
    end = np.flatnonzero(new[1:] & inside) + length
    anchor = anchors[first]
    digest = np.where(anchor >= _TOP, hasher(first, end) | np.uint64(1), np.uint64(0))
    # Only grams that are the smallest of some window can be anchors.
    lowest = np.flatnonzero(rank == ~sliding_min(~np.pad(anchors, width - 1), width))
    low = np.searchsorted(lowest, first)
    sizes = np.searchsorted(lowest, end - gram, side="right") - low
    owner = np.repeat(np.arange(len(first)), sizes)
    hits = rank[lowest[ranges(low, sizes)]] == anchor[owner]
    return first, end, anchor, digest, np.bincount(owner[hits], minlength=len(first)) > 1


def segments(docs: DataFrame, sequence: Sequence, length: int, gram: int) -> DataFrame:
    """Rows (shard, anchor, digest, doc_id, first, end, cyclic), one per segment.

    `shard` names the place where segments that may share windows meet.
    """
    bitmap = common_grams(docs, sequence, gram)

    def split(batches):
        for part, data, offsets in chunks(batches):
            values, borders = sequence(data, offsets)
            first, end, anchor, digest, cyclic = cut(values, borders, length, gram, bitmap)
            text = np.searchsorted(borders, first, side="right") - 1
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text].astype(np.int64)
            spread = mix(digest + (ids % SPREAD).astype(np.uint64))
            yield pa.record_batch({
                "shard": np.where(digest > 0, spread, anchor).view(np.int64),
                "anchor": np.where(digest > 0, anchor, np.uint64(0)).view(np.int64),
                "digest": digest.view(np.int64), "doc_id": ids,
                "first": (first - borders[text]).astype(np.int32),
                "end": (end - borders[text]).astype(np.int32), "cyclic": cyclic})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        split, "shard long, anchor long, digest long, doc_id long, first int, end int, cyclic boolean")


def recurring(parts: DataFrame, first_stays: bool) -> DataFrame:
    """Segments that may hold a recurring window: (anchor, doc_id, first, end, settled).

    Rare anchors: the segments whose anchor occurs at least twice, be it in
    other segments or, in a cyclic one, in the segment itself. Segments of
    common grams: one representative of equal ones in each place; the others
    are `settled`, all their windows have an earlier equal. With `first_stays`
    false a representative that has an equal is settled too, besides standing
    for the content.
    """

    def meet(batches):
        table = whole_partition(batches)
        if table is None:
            return
        shard, anchor, digest, ids, first, end, cyclic = (c.to_numpy() for c in table.columns)
        order = np.lexsort((first, ids, shard))
        shard = shard[order]
        starts = np.ones(len(shard), bool)
        starts[1:] = shard[1:] != shard[:-1]
        group = np.cumsum(starts) - 1
        alone = np.bincount(group)[group] == 1
        common = digest[order] != 0
        settled = common & ~(starts if first_stays else alone)
        for rows, done in ((order[(common & starts) | (~common & (~alone | cyclic[order]))], False),
                           (order[settled], True)):
            yield pa.record_batch({
                "anchor": np.where(digest[rows] != 0, anchor[rows], table["shard"].to_numpy()[rows]),
                "doc_id": ids[rows], "first": first[rows], "end": end[rows],
                "settled": np.full(len(rows), done)})

    return parts.repartition("shard").mapInArrow(
        meet, "anchor long, doc_id long, first int, end int, settled boolean")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """The two columns that matter; ids become long if they aren't."""
    if dict(docs.dtypes)["doc_id"] != "bigint":  # a needless cast would hide that shuffles are equal
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    return docs.select("doc_id", "text")


def with_repeated_spans(docs: DataFrame, parts: DataFrame, pieces, decide) -> DataFrame:
    """All rows of `docs` with `spans`, their repeated [first, end) ranges or null.

    `pieces` cuts the wanted segments out of the texts, as rows (anchor, doc_id,
    first, piece); `decide` gets all pieces of its anchors and returns rows
    (doc_id, first, end).
    """
    # Both joins read this one shuffle of the texts. It leaves out null ids, as
    # the first join would: otherwise the two would need a shuffle each.
    by_id = docs.where("doc_id is not null").repartition("doc_id")
    # Rows move to their document before they become lists, which take more room.
    wanted = (parts.where("not settled").drop("settled").repartition("doc_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "first", "end")).alias("parts")))
    found = (by_id.join(wanted, "doc_id")
             .mapInArrow(pieces, "anchor long, doc_id long, first int, piece binary")
             .repartition("anchor")
             .mapInArrow(decide, "doc_id long, first int, end int"))
    spans = (parts.where("settled").select("doc_id", "first", "end").unionByName(found)
             .repartition("doc_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return by_id.join(spans, "doc_id", "left").select("doc_id", "text", "spans").unionByName(
        docs.where("doc_id is null").select("doc_id", "text"), allowMissingColumns=True)


def listed_parts(part: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Text number and fields of all entries of the column `parts`."""
    column = part.column("parts")
    entries = column.flatten()
    owner = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
    return owner, {name: entries.field(name).to_numpy() for name in ("anchor", "first", "end")}


def anchor_groups(batches, limit: int):
    """Pieces of a partition in order of anchor, about `limit` bytes at a time.

    No anchor's pieces are parted. Yields (doc_id, first, pieces).
    """
    table = whole_partition(batches)
    if table is None:
        return
    anchor = table["anchor"].to_numpy()
    order = np.argsort(anchor, kind="stable")
    table = table.take(order)
    anchor = anchor[order]
    sizes = np.cumsum(pc.binary_length(table["piece"]).to_numpy())
    borders = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(anchor))
    low = 0
    while low < len(anchor):
        done = sizes[low - 1] if low else 0
        full = int(np.searchsorted(sizes, done + limit, side="right"))
        high = borders[max(np.searchsorted(borders, full, side="right") - 1,
                           np.searchsorted(borders, low, side="right"))]
        part = table.slice(low, high - low)
        yield (part["doc_id"].to_numpy(), part["first"].to_numpy(),
               part["piece"].combine_chunks())
        low = int(high)
