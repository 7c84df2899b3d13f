"""Encodes texts to token ids and back, many pieces of text at a time."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.pair_merging import SPLIT_PATTERN, merge_pairs
from marketlens.llm.tables import read_table
from marketlens.llm.text import chunks, mix, ranges

#: Pieces whose ids a Python worker remembers; it starts afresh when full.
REMEMBERED_PIECES = 200_000
#: Matrices grow with the square of a piece's length; longer pieces use a heap.
MATRIX_BYTES = 512
#: Cells of one matrix, and ids decoded at once.
MATRIX_CELLS, IDS_AT_ONCE = 1 << 18, 1 << 18

_NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """Hash table from pairs of ids to the id that merges them, looked up by arrays."""

    def __init__(self, pairs: dict[int, int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, _NO_PAIR, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):  # each free slot takes one key, the others try the next
            free = np.flatnonzero(self._keys[slots] < 0)
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            self._keys[slots[placed]], self._values[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also ranks; _NO_PAIR where two ids don't merge."""
        found = np.full(left.shape, _NO_PAIR, np.int32)
        open_ = np.flatnonzero(right.ravel() >= 0)
        keys = left.ravel()[open_].astype(np.int64) << 32 | right.ravel()[open_]
        slots, flat = self._slots(keys), found.ravel()
        while len(open_):
            there = self._keys[slots]
            hit = there == keys
            flat[open_[hit]] = self._values[slots[hit]]
            on = ~hit & (there >= 0)
            open_, keys, slots = open_[on], keys[on], (slots[on] + 1) & self._mask
        return found


def merge_rows(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """Byte-pair merging of all rows at once; rows are padded with -1.

    In each round every row merges its leftmost pair of lowest rank and closes
    the gap. Rows without a pair are finished and leave the matrix.
    """
    done = np.full_like(ids, -1)
    rows = np.arange(len(ids))
    while len(rows):
        rank = table(ids[:, :-1], ids[:, 1:])
        best = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
        lowest = rank[np.arange(len(rows)), best] if rank.shape[1] else np.full(len(rows), _NO_PAIR)
        going = lowest < _NO_PAIR
        done[rows[~going], :ids.shape[1]] = ids[~going]
        rows, ids, best = rows[going], ids[going], best[going]
        ids[np.arange(len(rows)), best] = lowest[going]
        column = np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
    return done


class Vocabulary:
    """Ranks of byte strings, as ids to encode with and to decode."""

    def __init__(self, definition: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, definition.splitlines())}
        self._pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items()
            for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self._table = PairTable(self._pairs)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _learn(self, pieces: list[str]) -> None:
        """Ids of new pieces, by matrices of pieces of about the same length."""
        raw = [piece.encode() for piece in pieces]
        sizes = np.array([len(r) for r in raw])
        width = 1
        while len(pieces) and width <= MATRIX_BYTES:
            inside = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            step = max(1, MATRIX_CELLS // width)
            for low in range(0, len(inside), step):
                some = inside[low:low + step]
                ids = np.full((len(some), width), -1, np.int32)
                filled = np.arange(width) < sizes[some][:, None]
                ids[filled] = self._byte_ids[np.frombuffer(b"".join(raw[i] for i in some), np.uint8)]
                ids = merge_rows(ids, self._table)
                kept = ids >= 0
                flat, ends = ids[kept].tobytes(), np.cumsum(kept.sum(axis=1)) * 4
                for i, a, b in zip(some.tolist(), [0, *ends.tolist()], ends.tolist()):
                    self._known[pieces[i]] = flat[a:b]
            width *= 2
        for i in np.flatnonzero(sizes > MATRIX_BYTES):
            symbols = self._byte_ids[np.frombuffer(raw[i], np.uint8)].tolist()
            merge_pairs(symbols, self._pairs)
            self._known[pieces[i]] = np.array([s for s in symbols if s >= 0], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        pieces = [self._pieces(text or "") for text in texts]
        self._learn(list(set(chain.from_iterable(pieces)) - self._known.keys()))
        ids = [b"".join(map(self._known.__getitem__, some)) for some in pieces]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Bytes of lists of ids, given end to end with the lists' borders."""
        sizes = self._sizes[ids]
        data = self._bytes[ranges(self._starts[ids], sizes)]
        ends = np.append(0, np.cumsum(sizes))[offsets].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                     [None, pa.py_buffer(ends), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def _vocabulary(definition: bytes) -> Vocabulary:
    return Vocabulary(definition)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of each text, as rows (doc_id, ids).

    `ranks` is the path of a tiktoken rank file; texts are split by
    SPLIT_PATTERN and hold no special tokens. A null text has no ids.
    """
    definition = Path(ranks).read_bytes()

    def encode(batches):
        vocabulary = _vocabulary(definition)
        for part, _, _ in chunks(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "ids": vocabulary.encode(part.column("text").to_pylist())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds `decoded`, the bytes that the ids of each row (doc_id, ids) stand for."""
    definition = Path(ranks).read_bytes()

    def decode(batches):
        vocabulary = _vocabulary(definition)
        for batch in batches:
            borders = batch.column("ids").offsets.to_numpy().astype(np.int64)
            low = 0
            while low < batch.num_rows:
                high = int(np.searchsorted(borders, borders[low] + IDS_AT_ONCE, side="right")) - 1
                part = batch.slice(low, max(1, high - low))
                ids, ends = part.column("ids"), borders[low:low + part.num_rows + 1]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "ids": ids,
                    "decoded": vocabulary.decode(ids.flatten().to_numpy(), ends - ends[0])})
                low += part.num_rows

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary")


def token_round_trip(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
