"""Removes passages of words that an earlier document already had."""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.passages import (anchor_groups, ids_and_texts, listed_parts, recurring,
                                     segments, with_repeated_spans)
from marketlens.llm.tables import read_table
from marketlens.llm.text import NON_SPACE, SpanHasher, chunks, text_bytes, word_spans

#: Words of the grams that serve as anchors.
GRAM_WORDS = 5
#: Text compiled into one automaton, small enough for it to stay in the processor's cache.
AUTOMATON_BYTES = 256 << 10
#: Words are written as characters from here on, clear of the surrogates.
_FIRST_CHARACTER = 0xE000
#: Different words that one character can tell apart; beyond, each takes two.
ONE_CHARACTER = 0x110000 - _FIRST_CHARACTER


def _word_hashes(data, offsets):
    starts, ends, _ = word_spans(data, offsets, NON_SPACE)
    return SpanHasher(data)(starts, ends), np.searchsorted(starts, offsets)


def _word_pieces(batches):
    for part, data, offsets in chunks(batches):
        starts, ends, _ = word_spans(data, offsets, NON_SPACE)
        owner, listed = listed_parts(part)
        base = np.searchsorted(starts, offsets)[owner]
        text = data.tobytes()
        low, high = starts[base + listed["first"]], ends[base + listed["end"] - 1]
        yield pa.record_batch({
            "anchor": listed["anchor"], "doc_id": part.column("doc_id").take(pa.array(owner)),
            "first": listed["first"],
            "piece": pa.array([text[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())})


def words_as_characters(numbers: np.ndarray, one: int = ONE_CHARACTER) -> tuple[str, int]:
    """A text with one or two characters per word number, and which of the two.

    The first of two characters comes from the lower half of the characters and
    the second from the upper, so a passage is only found where a word begins.
    """
    width = 1 if numbers.max(initial=0) < one else 2
    if width == 2:
        half = one // 2
        numbers = np.column_stack([numbers // half, half + numbers % half]).ravel()
    return (numbers + _FIRST_CHARACTER).astype("<u4").tobytes().decode("utf-32-le"), width


def later_occurrences(window: int):
    """Locates every occurrence of the recurring windows among the pieces it gets.

    Words become characters and windows become strings. Windows that occur
    twice or more are confirmed and compiled into an Aho-Corasick automaton
    with their earliest place; the pieces then stream through it.
    """

    def decide(batches):
        for ids, first, pieces in anchor_groups(batches, AUTOMATON_BYTES):
            data, offsets = text_bytes(pieces)
            starts, ends, _ = word_spans(data, offsets, NON_SPACE)
            borders = np.searchsorted(starts, offsets)
            _, numbers = np.unique(SpanHasher(data)(starts, ends), return_inverse=True)
            # Pieces in order of place, so that the first window met is the earliest.
            texts, width = words_as_characters(numbers)
            windows = SpanHasher(numbers).windows(window)
            counts = np.diff(borders) - window + 1
            owner = np.repeat(np.arange(len(ids)), counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            position = borders[owner] + at
            place = first[owner] + at
            order = np.lexsort((place, ids[owner], windows[position]))
            hashes = windows[position][order]
            new = np.append(True, hashes[1:] != hashes[:-1])
            again = np.append(~new[1:], False)
            automaton = ahocorasick.Automaton()
            for k in order[new & again].tolist():
                p = int(position[k]) * width
                automaton.add_word(texts[p:p + window * width], (int(ids[owner[k]]), int(place[k])))
            if not len(automaton):
                continue
            automaton.make_automaton()
            where, begin = [], []
            for k, (doc, start) in enumerate(zip(ids.tolist(), first.tolist())):
                shift = start - window + 1
                for end, earliest in automaton.iter(texts[borders[k] * width:borders[k + 1] * width]):
                    found = end // width + shift
                    if earliest != (doc, found):
                        where.append(doc)
                        begin.append(found)
            where, begin = np.array(where, np.int64), np.array(begin, np.int64)
            # Neighbouring windows of a document become one range.
            new = np.append(True, (where[1:] != where[:-1]) | (begin[1:] != begin[:-1] + 1))[:len(where)]
            last = np.append(new[1:], True)[:len(where)]
            yield pa.record_batch({"doc_id": where[new], "first": begin[new].astype(np.int32),
                                   "end": (begin[last] + window).astype(np.int32)})

    return decide


def _without_spans(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            n = len(words)
            if spans:
                keep = bytearray(b"\1") * n
                for span in spans:
                    keep[span["first"]:span["end"]] = bytes(span["end"] - span["first"])
                words = list(compress(words, keep))
            rows.append((n, n - len(words), b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()),
                               "kept_text": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Removes every word inside a run of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same
    one; the first occurrence stays. Words are runs of non-space characters,
    compared as they are, and windows are judged on the input texts.

    Takes columns doc_id (long, one row per id) and text; others are ignored.
    Returns doc_id, n_words, n_removed and kept_text, the kept words joined by
    single spaces. A null text has no words; a text shorter than the window
    loses none. Rows with a null doc_id are never matched and keep their words.
    """
    docs = ids_and_texts(docs)
    parts = recurring(segments(docs, _word_hashes, window, GRAM_WORDS), first_stays=True)
    spans = with_repeated_spans(docs, parts, _word_pieces, later_occurrences(window))
    return spans.mapInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document and how many a repeated 20-word passage removes."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
