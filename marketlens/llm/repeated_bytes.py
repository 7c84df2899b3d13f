"""Removes byte strings that occur more than once, found on Burrows-Wheeler transforms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.passages import (anchor_groups, ids_and_texts, listed_parts, recurring,
                                     segments, with_repeated_spans)
from marketlens.llm.tables import read_table
from marketlens.llm.text import SpanHasher, chunks, covered, ranges, text_bytes

#: Bytes of the grams that serve as anchors.
GRAM_BYTES = 32
#: Text sorted at once. The anchor with the most text sets the real maximum.
TRANSFORM_BYTES = 1 << 19
#: Symbols of 9 bits (a byte, or the end of a text) that one sort key holds.
_PACKED = 7


def _bytes(data, offsets):
    return data, offsets


def _suffix_order(symbols: np.ndarray, left: np.ndarray,
                  depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first `depth` symbols or more, by prefix doubling.

    `left` counts the symbols up to the end of the text. Ends of texts all
    differ, in order of position. Also returns where the order changes within
    the first _PACKED symbols.
    """
    n = len(symbols)
    padded = np.append(symbols, np.zeros(_PACKED, np.int64))
    packed = symbols.copy()
    for size in range(1, _PACKED):
        packed = (packed << 9) | padded[size:n + size]
    short = left < _PACKED
    packed[short] &= -1 << (9 * (_PACKED - left[short]))
    order = np.argsort(packed, kind="stable")
    new = np.ones(n + 1, bool)
    new[1:n] = (packed[order[1:]] != packed[order[:-1]]) | short[order[1:]] | short[order[:-1]]
    shallow = new.copy()
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new[:-1], np.arange(n), 0))
    size = _PACKED
    while size < depth:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        suffix = order[tied]
        key = (rank[suffix] << 32) | rank[np.minimum(suffix + size, n - 1)]
        by_key = np.argsort(key, kind="stable")
        suffix, key = suffix[by_key], key[by_key]
        order[tied] = suffix
        # A text's end within the first 2 * size symbols tells a suffix from all others.
        ends = left[suffix] < 2 * size
        new[tied[1:]] |= (key[1:] != key[:-1]) | ends[1:] | ends[:-1]
        start = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[suffix] = start
        size *= 2
    return order, shallow


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Mask of the positions whose next `length` bytes also start elsewhere.

    Matches stay within texts. Common prefixes of neighbours in the suffix
    order come by increasing value: from all strings of _PACKED bytes, each
    step puts one byte in front of the intervals found last, and the end of a
    new interval has the step's length as its common prefix. The search stops
    at `length`; borders without a value then have at least that much in common.
    """
    texts = len(offsets) - 1
    sizes = np.diff(offsets)
    place = np.arange(len(data)) + np.repeat(np.arange(texts), sizes)
    n = len(data) + texts
    symbols = np.zeros(n, np.int64)
    symbols[place] = data.astype(np.int64) + 1
    ends = offsets[1:] + np.arange(texts)
    left = np.repeat(ends, sizes + 1) - np.arange(n)

    order, shallow = _suffix_order(symbols, left, length)
    before = order - 1
    transform = symbols[before]
    inverse = np.empty(n, np.int64)
    inverse[order] = np.arange(n)
    known = shallow
    low = np.flatnonzero(known[:-1])
    high = np.append(low[1:], n)
    for _ in range(_PACKED, length):
        if not len(low):
            break
        sizes = high - low
        rows = ranges(low, sizes)
        symbol = transform[rows]
        owner = np.repeat(np.arange(len(low)), sizes)[symbol > 0]
        rows, symbol = rows[symbol > 0], symbol[symbol > 0]
        target = inverse[before[rows]]
        by_target = np.argsort(target)
        target = target[by_target]
        group = (owner * 512 + symbol)[by_target]
        new = np.append(True, group[1:] != group[:-1])
        low, high = target[new[:len(target)]], target[np.append(new[1:], True)[:len(target)]] + 1
        fresh = ~known[high]
        low, high = low[fresh], high[fresh]
        known[high] = True
    alike = ~known[1:n]
    found = np.zeros(n, bool)
    found[order[1:][alike]] = True
    found[order[:-1][alike]] = True
    return found[place]


def _byte_pieces(batches):
    for part, data, offsets in chunks(batches):
        owner, listed = listed_parts(part)
        text, base = data.tobytes(), offsets[owner]
        low, high = (base + listed["first"]).tolist(), (base + listed["end"]).tolist()
        yield pa.record_batch({
            "anchor": listed["anchor"], "doc_id": part.column("doc_id").take(pa.array(owner)),
            "first": listed["first"],
            "piece": pa.array([text[a:b] for a, b in zip(low, high)], pa.binary())})


def _repeats(length: int):
    """Ranges of the pieces covered by strings that recur among them.

    Equal pieces enter the transform once; all their strings recur.
    """

    def decide(batches):
        for ids, first, pieces in anchor_groups(batches, TRANSFORM_BYTES):
            data, offsets = text_bytes(pieces)
            _, one, which, copies = np.unique(
                SpanHasher(data)(offsets[:-1], offsets[1:]),
                return_index=True, return_inverse=True, return_counts=True)
            sizes = np.diff(offsets)[one]
            borders = np.append(0, np.cumsum(sizes))
            text = data[ranges(offsets[one], sizes)]
            starts = repeated_starts(text, borders, length)
            for k in np.flatnonzero(copies > 1):
                starts[borders[k]:borders[k + 1] - length + 1] = True
            inside = covered(np.flatnonzero(starts), length, len(text))
            border = np.zeros(len(text) + 1, bool)
            border[borders] = True
            low = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
            high = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
            owner = np.searchsorted(borders, low, side="right") - 1
            # Each distinct piece's ranges go to all places it stands for.
            per = np.bincount(owner, minlength=len(one))
            rows = ranges((np.cumsum(per) - per)[which], per[which])
            piece = np.repeat(np.arange(len(ids)), per[which])
            shift = first[piece] - borders[which[piece]]
            yield pa.record_batch({"doc_id": ids[piece], "first": (low[rows] + shift).astype(np.int32),
                                   "end": (high[rows] + shift).astype(np.int32)})

    return decide


def _without_spans(whole_characters: bool):
    def remove(batches):
        for part, data, offsets in chunks(batches):
            column = part.column("spans")
            entries = column.flatten()
            owner = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
            low, high = (entries.field(x).to_numpy().astype(np.int64) for x in ("first", "end"))
            removed = covered(offsets[owner] + low, high - low, len(data))
            if whole_characters:
                character = np.cumsum(data & 0xC0 != 0x80)
                hit = np.zeros(len(data) + 1, bool)
                hit[character[removed]] = True
                removed = hit[character]
            total = np.append(0, np.cumsum(removed))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            at_border = offsets[:-1][offsets[:-1] < len(data)]
            begins[at_border] = removed[at_border]
            runs = np.append(0, np.cumsum(begins))
            n_bytes, n_removed = np.diff(offsets), np.diff(total[offsets])
            kept = np.append(0, np.cumsum(n_bytes - n_removed)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": n_bytes, "n_removed": n_removed,
                "n_spans": np.diff(runs[offsets]),
                "kept": pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(kept), pa.py_buffer(data[~removed])])})

    return remove


def remove_repeated_bytes(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Removes every byte inside a string of `length` bytes that occurs twice or more.

    Texts are taken as UTF-8; strings may overlap, also within one document,
    never cross documents, and are judged on the input texts. All occurrences
    go, the first included.

    Takes columns doc_id (long, one row per id) and text; others are ignored.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept,
    the remaining bytes. They may hold part of a character, unless `whole_characters`
    removes that too. A null text is empty. Rows with a null doc_id are never
    matched and keep their text.
    """
    docs = ids_and_texts(docs)
    parts = recurring(segments(docs, _bytes, length, GRAM_BYTES), first_stays=False)
    spans = with_repeated_spans(docs, parts, _byte_pieces, _repeats(length))
    return spans.mapInArrow(
        _without_spans(whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document and how many repeated 400-byte strings remove."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
