"""Marks the words of documents that a benchmark's items contain as well."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.text import (ALPHANUMERIC, LOWER, SpanHasher, chunks, covered, ranges,
                                 text_bytes, word_spans)

#: Items are searched in blocks of about this much text, each sent to all executors.
BLOCK_BYTES = 16 << 20

_FOUND = "doc_id long, text string, spans array<struct<first:int,end:int>>, items array<string>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words and the border of each text's words."""
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
    return SpanHasher(data)(starts, ends), np.searchsorted(starts, offsets)


@dataclass
class ItemWindows:
    """Distinct windows of a block of items, filed under their rarest word."""

    prefix: np.ndarray    # distinct rarest words, sorted
    borders: np.ndarray   # of each prefix word's windows
    position: np.ndarray  # of the rarest word in the window
    size: np.ndarray      # words of the window
    words: np.ndarray     # all windows' words, one after another
    start: np.ndarray     # first word of each window in `words`
    items: list[list[str]]

    @classmethod
    def of(cls, ids: list[str], column: pa.Array, window: int,
           frequency: Callable[[np.ndarray], np.ndarray]) -> ItemWindows:
        words, borders = _words(*text_bytes(column))
        counts = np.diff(borders)
        owner = np.repeat(np.arange(len(ids)), np.where(counts > 0, np.maximum(1, counts - window + 1), 0))
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        start, size = borders[owner] + rank, np.minimum(window, counts[owner])
        digest = SpanHasher(words)(start, start + size)
        _, one, which = np.unique(digest, return_index=True, return_inverse=True)
        items: list[set[str]] = [set() for _ in one]
        for window_number, item in zip(which.tolist(), owner.tolist()):
            items[window_number].add(ids[item])
        start, size = start[one], size[one]
        # The order of the shingles: rarest first, ties by hash.
        rarity = np.zeros(len(words), np.int64)
        rarity[np.lexsort((words, frequency(words)))] = np.arange(len(words))
        _, same = np.unique(words, return_inverse=True)
        lowest = np.full(len(words), len(words))
        np.minimum.at(lowest, same, rarity)
        rarity = lowest[same]
        position = np.array([int(rarity[a:a + n].argmin()) for a, n in zip(start, size)], np.int64)
        rarest = words[start + position] if len(start) else words[:0]
        order = np.argsort(rarest, kind="stable")
        prefix, first = np.unique(rarest[order], return_index=True)
        return cls(prefix, np.append(first, len(order)), position[order], size[order], words,
                   start[order], [sorted(items[k]) for k in order.tolist()])

    def occurrences(self, words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every exact occurrence in the texts."""
        if not len(self.prefix) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(self.prefix, words), len(self.prefix) - 1)
        at = np.flatnonzero(self.prefix[slot] == words)
        slot = slot[at]
        many = self.borders[slot + 1] - self.borders[slot]
        window = ranges(self.borders[slot], many)
        at = np.repeat(at, many)
        # The word's position fixes the only place where the window can start.
        start = at - self.position[window]
        text = np.searchsorted(borders, at, side="right") - 1
        fits = (start >= borders[text]) & (start + self.size[window] <= borders[text + 1])
        start, window = start[fits], window[fits]
        for k in range(int(self.size.max())):
            inside = k < self.size[window]
            same = ~inside
            same[inside] = words[start[inside] + k] == self.words[self.start[window[inside]] + k]
            start, window = start[same], window[same]
        return start, window


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """How often each of the items' words occurs in all documents."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for _, data, offsets in chunks(batches):
            words, _ = _words(data, offsets)
            slot = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            total += np.bincount(slot[vocabulary[slot] == words], minlength=len(vocabulary))
        held = np.flatnonzero(total)
        yield pa.record_batch({"word": held, "n": total[held]})

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        found = (docs.select("text").mapInArrow(count, "word long, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
        counts[found.word.to_numpy(np.int64)] = found.n
    return lambda words: counts[np.searchsorted(vocabulary, words)]


def _search(windows: ItemWindows):
    """Adds one block's occurrences to the spans and items found so far."""

    def search(batches):
        for part, data, offsets in chunks(batches):
            words, borders = _words(data, offsets)
            start, window = windows.occurrences(words, borders)
            text = np.searchsorted(borders, start, side="right") - 1
            spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
            hit = covered(start, windows.size[window], len(words)) if len(start) else np.zeros(len(words), bool)
            for k in np.unique(text).tolist():
                edge = np.diff(hit[borders[k]:borders[k + 1]].astype(np.int8), prepend=0, append=0)
                spans[k] = (spans[k] or []) + [
                    {"first": a, "end": b} for a, b in zip(np.flatnonzero(edge == 1).tolist(),
                                                           np.flatnonzero(edge == -1).tolist())]
            found: dict[int, set[str]] = {}
            for k, w in set(zip(text.tolist(), window.tolist())):
                found.setdefault(k, set()).update(windows.items[w])
            for k, names in found.items():
                items[k] = sorted(names.union(items[k] or []))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "text": part.column("text"),
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                "items": pa.array(items, pa.list_(pa.string()))})

    return search


def _totals(search):
    """Counts each document's words and hits after the last search, in the same Python process."""

    def total(batches):
        for part, data, offsets in chunks(search(batches)):
            _, borders = _words(data, offsets)
            counts = np.diff(borders)
            spans = part.column("spans").to_pylist()
            hit = [int(covered(np.array([s["first"] for s in some]),
                               np.array([s["end"] - s["first"] for s in some]), n).sum()) if some else 0
                   for some, n in zip(spans, counts.tolist())]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": counts,
                                   "n_hit": pa.array(hit, pa.int64()), "spans": part.column("spans"),
                                   "items": part.column("items")})

    return total


def find_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Finds every run of `window` words of a benchmark item in the documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. An item of fewer words than the window is looked for whole.
    A window occurs only where its rarest word does, so only those places are
    compared, word by word.

    Takes documents (doc_id, text) and items (item_id, text); other columns are
    ignored. Returns doc_id, n_words, n_hit (words inside any occurrence), spans
    (the [first, end) word ranges found) and items, the sorted distinct ids, as
    strings, of the items found. Null texts have no words; items without an id
    are skipped. A large benchmark is searched in blocks, one after another.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text",
                        F.expr("cast(array() as array<struct<first:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    benchmark = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, search = -(-size // block_bytes), iter
    for block in range(blocks):
        if block:  # keeps one block in memory at a time
            found = found.mapInArrow(search, _FOUND).checkpoint()
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = chosen.toPandas().sort_values(["item_id", "text"])
        texts = pa.array(rows.text.tolist(), pa.large_string())
        frequency = _frequencies(docs, np.unique(_words(*text_bytes(texts))[0]))
        windows = ItemWindows.of(rows.item_id.tolist(), texts, window, frequency)
        search = _search(windows)
    return found.mapInArrow(_totals(search), "doc_id long, n_words long, n_hit long, "
                            "spans array<struct<first:int,end:int>>, items array<string>")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the benchmark that each document contains."""
    found = find_benchmark_overlap(read_table(spark, sf_dir, "documents"),
                                   read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
