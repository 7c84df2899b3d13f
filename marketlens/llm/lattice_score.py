"""Scores documents by how likely a language model finds them.

The model writes a text piece by piece, out of the vocabulary of an existing
tokenizer. A word can be put together in many ways, and each counts: its
probability is the sum over all segmentations, found by one forward pass through
the lattice of pieces. No piece reaches over a space, so the probability of a
text is the product of those of its words.

How likely a piece is, is learned from the corpus: the vocabulary's own scores say
what to expect before any text is seen, and the pieces of all training documents
outweigh them the more text there is.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import exp, log1p
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.corpus_values import RARE, CommonValues, add_rare_values
from marketlens.llm.tables import read_table
from marketlens.llm.text import LOWER, NON_SPACE, SpanHasher, chunks, word_spans
from marketlens.session import fresh_folder

#: Words whose pieces or score a Python worker remembers; it starts afresh when full.
REMEMBERED_WORDS = 500_000
#: Stands for the end of a text among the hashes of words.
END = 0


class Pieces:
    """A tokenizer's vocabulary as byte strings, lower-case ones only; a space begins a word."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        n = self._model.get_piece_size()
        self.number = np.full(n, -1)  # of each id's byte string
        self.strings: dict[bytes, int] = {}
        expected = []
        for i in sorted(range(n), key=self._model.is_byte):  # a byte that is a piece as well is that piece
            text = self._model.id_to_piece(i)
            if self._model.is_control(i) or self._model.is_unknown(i):
                continue
            raw = bytes([int(text[3:5], 16)]) if self._model.is_byte(i) else text.replace("▁", " ").encode()
            if b" " in raw[1:] or raw != raw.lower():
                continue
            self.number[i] = self.strings.setdefault(raw, len(self.strings))
            if self.number[i] == len(expected):
                # Scores are ranks below zero, and pieces about as frequent as one by their rank.
                expected.append(1 / (n if self._model.is_byte(i) else 2 - self._model.get_score(i)))
        self.expected = np.array(expected) / sum(expected)
        self._known: dict[int, np.ndarray] = {}

    def count(self, hashes: list[int], words: list[str], times: np.ndarray) -> np.ndarray:
        """How often the words' usual segmentation has each piece; a word's hash is its key."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = [i for i, h in enumerate(hashes) if h not in self._known]
        for i, ids in zip(new, self._model.encode([words[i] for i in new], num_threads=1)):
            self._known[hashes[i]] = np.array(ids, np.int32)
        ids = [self._known[h] for h in hashes]
        numbers = self.number[np.concatenate(ids)] if ids else np.zeros(0, np.int64)
        times = np.repeat(times, [len(some) for some in ids])
        return np.bincount(numbers[numbers >= 0], times[numbers >= 0], len(self.strings)).astype(np.int64)


class Lattice:
    """Probabilities of words under all their segmentations."""

    def __init__(self, pieces: Pieces, log_weights: np.ndarray):
        self._matches = ahocorasick.Automaton()
        for raw, i in pieces.strings.items():
            self._matches.add_word(raw.decode("latin-1"), (len(raw), float(log_weights[i])))
        self._matches.make_automaton()
        self._reach = max(map(len, pieces.strings)) + 1
        self._known: dict[int, float] = {}

    def word(self, raw: bytes) -> float:
        """Natural logarithm of the probability of a word; takes bounded memory."""
        sums, last, total, reach = [0.0] * self._reach, -1, 0.0, self._reach
        for end, (size, weight) in self._matches.iter(" " + raw.decode("latin-1")):
            way = sums[(end + 1 - size) % reach] + weight
            if end != last:
                total, last = way, end
            elif way > total:
                total = way + log1p(exp(total - way))
            else:
                total += log1p(exp(way - total))
            sums[(end + 1) % reach] = total
        return total

    def __call__(self, hashes: list[int], words: list[bytes]) -> np.ndarray:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        for h, raw in zip(hashes, words):
            if h not in known:
                known[h] = self.word(raw)
        return np.array([known[h] for h in hashes])


@lru_cache(maxsize=1)
def _pieces(definition: bytes) -> Pieces:
    return Pieces(definition)


@lru_cache(maxsize=1)
def _lattice(definition: bytes, log_weights: bytes) -> Lattice:
    return Lattice(_pieces(definition), np.frombuffer(log_weights))


def _words(data: np.ndarray, offsets: np.ndarray):
    """Distinct lower-cased words of some texts: (hashes, byte strings, number and text of each word)."""
    lowered = LOWER[data]
    starts, ends, text = word_spans(lowered, offsets, NON_SPACE)
    hashes, first, number = np.unique(SpanHasher(lowered)(starts, ends), return_index=True, return_inverse=True)
    raw = lowered.tobytes()
    return hashes.view(np.int64), [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], number, text


def count_words(docs: DataFrame, definition: bytes) -> DataFrame:
    """Rows (piece, key, uses, learned): words by hash, and the pieces of training documents by number.

    `docs` has text and held_out. `uses` counts all texts, `learned` those not held out.
    """

    def count(batches):
        pieces = _pieces(definition)
        for part, data, offsets in chunks(batches):
            trains = ~part.column("held_out").to_numpy(zero_copy_only=False)
            hashes, words, number, text = _words(data, offsets)
            uses = np.bincount(number, minlength=len(hashes))
            learned = np.bincount(number[trains[text]], minlength=len(hashes))
            some = np.flatnonzero(learned)
            found = pieces.count(hashes[some].tolist(), [words[i].decode() for i in some], learned[some])
            used = np.flatnonzero(found)
            yield pa.record_batch({
                "piece": np.repeat([False, True], [len(hashes) + 1, len(used)]),
                "key": np.concatenate([hashes, [END], used]),
                "uses": np.concatenate([uses, [part.num_rows], found[used]]),
                "learned": np.concatenate([learned, [trains.sum()], found[used]])})

    return docs.select("text", "held_out").mapInArrow(
        count, "piece boolean, key bigint, uses bigint, learned bigint").groupBy("piece", "key").agg(
        F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str, spark: SparkSession) -> DataFrame:
    """Log10 probabilities of every text, by the lattice of pieces and by word counts.

    `vocabulary` is the path of a sentencepiece model with single bytes among its
    pieces. The model learns from the documents for which `held_out` is not true.
    It sees A-Z as a-z and any white space as one space; a null text is empty.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those found in
    training texts), train_tokens, score, and base_score: the sum of
    log10((c + 1) / (N + V + 1)) over tokens seen c times among the N training
    tokens, V of them distinct. One row comes back for each row, also for equal ones
    and those without a doc_id. Words are told apart by 64-bit hashes.
    """
    definition = Path(vocabulary).read_bytes()
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = fresh_folder(spark, "word-counts")
    count_words(docs, definition).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.where("not piece").agg(F.sum("uses"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    uses, tokens, distinct = (n or 0 for n in totals)
    names = ["n_known", "log_counts"]
    values = counts.where("not piece").select("key", "uses", (F.col("learned") > 0).cast("long").alias("n_known"),
                                              F.log10(F.col("learned") + 1).alias("log_counts"))
    common = CommonValues(values, uses, names)

    pieces = _pieces(definition)
    seen = counts.where("piece or key = 0").select("piece", "key", "learned").toPandas()  # one row per piece
    weights = pieces.expected * len(pieces.expected)
    weights[seen.key[seen.piece]] += seen.learned[seen.piece]
    ends = seen.learned[~seen.piece].sum() + 1
    end_weight = np.log(ends / (weights.sum() + ends))
    log_weights = np.log(weights / (weights.sum() + ends)).tobytes()

    def score(batches):
        lattice = _lattice(definition, log_weights)
        for part, data, offsets in chunks(batches):
            rows = part.num_rows
            hashes, words, number, text = _words(data, offsets)
            logs = np.bincount(text, lattice(hashes.tolist(), words)[number], rows) + end_weight
            held, times = np.unique(text * len(hashes) + number, return_counts=True)
            owner, number = np.divmod(held, max(len(hashes), 1))
            # The end of each text is one more word of it.
            owner, keys = np.append(owner, np.arange(rows)), np.append(hashes[number], np.full(rows, END))
            order = np.argsort(owner, kind="stable")
            sums, rare = common(keys[order], np.append(times, np.ones(rows, np.int64))[order], owner[order], rows)
            yield pa.record_batch({
                "row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": np.bincount(text, minlength=rows) + 1, "score": logs / np.log(10), **sums, "rare": rare})

    found = docs.mapInArrow(score, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, score double, "
                                   f"n_known bigint, log_counts double, rare {RARE}")
    return add_rare_values(found, values, names).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(tokens + distinct + 1.0))).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores all documents with a model learned from about six in seven of them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, sf_dir, "documents"), held_out, vocabulary, spark)
