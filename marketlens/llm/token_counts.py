"""Counts the tokens of documents without producing them."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.pair_merging import SPLIT_PATTERN, merge_pairs
from marketlens.llm.tables import read_table

#: Pieces whose counts a Python worker remembers; it starts afresh when full.
REMEMBERED_PIECES = 500_000


class PieceCounts(dict):
    """Tokens per piece of text: its bytes less the merges that apply to them."""

    def __init__(self, merges: list):
        super().__init__()
        self._symbols = _byte_characters()
        numbers = {c: i for i, c in enumerate(self._symbols)}
        self._pairs = {}
        for pair in merges:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if left + right in numbers:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._pairs[numbers[left] << 32 | numbers[right]] = len(numbers)
            numbers[left + right] = len(numbers)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        symbols = list(piece.encode())
        self[piece] = count = len(symbols) - merge_pairs(symbols, self._pairs)
        return count


def _byte_characters() -> list[str]:
    """The printable character by which vocabulary files write each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file says."""

    def __init__(self, definition: bytes):
        settings = json.loads(definition)
        split = settings["pre_tokenizer"] or {}
        if (settings["model"]["type"] != "BPE" or settings["normalizer"]
                or split.get("type") != "ByteLevel" or split["add_prefix_space"]
                or not split.get("use_regex", True)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._count = PieceCounts(settings["model"]["merges"]).__getitem__
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self._special = special and regex.compile("|".join(map(regex.escape, special)))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if self._special and (parts := self._special.split(text))[1:]:
            return len(parts) - 1 + sum(sum(map(self._count, self._pieces(p))) for p in parts)
        return sum(map(self._count, self._pieces(text)))


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds up the tokens of each text: doc_id, n_bytes (UTF-8) and n_tokens.

    `tokenizer` is the path of a tokenizers JSON file with a byte-level BPE
    model. The count equals what that library returns without begin, end or
    padding tokens; a special token's own string inside a text is one token. A
    null text is empty. Only columns doc_id and text are read.
    """
    definition = Path(tokenizer).read_bytes()

    def count(batches):
        counter = _counter(definition)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(map(counter, texts), pa.int64())})

    sized = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Tokens of each document and whether they exceed a context of `limit` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > limit)
