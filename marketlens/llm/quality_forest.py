"""Judges documents by simple statistics and an isolation forest over them."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.text import (NON_SPACE, SpanHasher, byte_class, chunks, covered, mix, word_spans)

#: The forest and its threshold come from at most so many labelled documents.
LABELLED_DOCUMENTS = 20_000
#: Trees of the forest, documents that each of them splits, and how many of these are poor ones.
TREES, TREE_DOCUMENTS, TREE_POOR = 100, 256, 4
#: Words of the windows that count as repeated.
REPEAT_WORDS = 8
#: Added to shares before their logarithm, so that tiny ones don't differ much.
LEAST_SHARE = 0.1

_SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
_LINE = byte_class(lambda b: b != 0x0A)
_CAPITAL = byte_class(lambda b: chr(b).isascii() and chr(b).isupper())
_SMALL = byte_class(lambda b: chr(b).isascii() and chr(b).islower())
_CHARACTER = byte_class(lambda b: b & 0xC0 != 0x80)
_PUNCTUATION = byte_class(lambda b: b < 0x80 and not chr(b).isalnum() and NON_SPACE[b])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The forest's statistics, each a share or a mean, so that length alone says nothing.
RULES = ("symbols", "echoed_words", "capitals", "punctuation")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _again(keys: np.ndarray, all_of_them: bool) -> np.ndarray:
    """Mask of keys equal to an earlier one or, with all_of_them, to any other."""
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order[1:]] == keys[order[:-1]])[:len(keys)]
    if all_of_them:
        same |= np.append(same[1:], False)[:len(keys)]
    again = np.zeros(len(keys), bool)
    again[order] = same
    return again


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS and RULES of every text."""
    starts, ends, text = word_spans(data, offsets, NON_SPACE)
    borders = np.searchsorted(starts, offsets)
    hasher = SpanHasher(data)
    words = hasher(starts, ends)
    n_words = np.diff(borders)
    salt = mix(np.arange(len(offsets), dtype=np.uint64))

    low, high, line_text = word_spans(data, offsets, _LINE)
    spaceless = np.append(0, np.cumsum(NON_SPACE[data]))
    full = spaceless[high] > spaceless[low]
    low, high, line_text = low[full], high[full], line_text[full]
    duplicate = _again(hasher(low, high) ^ salt[line_text], all_of_them=False)
    n_dup_lines = np.bincount(line_text, duplicate, len(n_words)).astype(np.int64)

    windows = SpanHasher(words).windows(REPEAT_WORDS)
    inside = np.flatnonzero(text[:len(windows)] == text[REPEAT_WORDS - 1:])
    again = _again(windows[inside] ^ salt[text[inside]], all_of_them=True)
    repeated = covered(inside[again], REPEAT_WORDS, len(words))
    echo = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1]))[:len(words)]

    count = {name: _per_text(table[data], offsets) for name, table in (
        ("symbols", _SYMBOLS), ("capitals", _CAPITAL), ("small", _SMALL),
        ("punctuation", _PUNCTUATION))}
    word_chars = _per_text(_CHARACTER[data] & NON_SPACE[data], offsets)
    n_repeat_words = _per_text(repeated, borders)
    at_least_one = np.maximum(1, n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": count["symbols"],
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words,
        "symbols": count["symbols"] / at_least_one,
        "echoed_words": _per_text(echo, borders) / at_least_one,
        "capitals": count["capitals"] / np.maximum(1, count["capitals"] + count["small"]),
        "punctuation": count["punctuation"] / at_least_one}


class IsolationForest:
    """Random splits of small samples; rows that few splits set apart are anomalous.

    A sample is `good` rows and a few `poor` ones. These few make the splits reach
    to where poor rows lie; more would hide each other, as no split sets a crowd apart.
    """

    def __init__(self, good: np.ndarray, poor: np.ndarray, trees: int = TREES,
                 size: int = TREE_DOCUMENTS, seed: int = 0):
        rng = np.random.default_rng(seed)
        few = min(TREE_POOR, len(poor))
        many = min(size - few, len(good))
        size = many + few
        self._depth = max(1, int(np.ceil(np.log2(max(2, size)))))
        self._typical = _path_beyond(np.array([size]))[0] or 1.0
        nodes = 2 ** (self._depth + 1) - 1
        self._column = np.full((trees, nodes), -1, np.int16)
        self._value = np.zeros((trees, nodes))
        self._length = np.zeros((trees, nodes))
        for tree in range(trees):
            sample = np.concatenate([good[rng.choice(len(good), many, replace=False)],
                                     poor[rng.choice(len(poor), few, replace=False)] if few else poor])
            self._grow(tree, 0, 0, sample, rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng) -> None:
        varied = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else []
        if depth == self._depth or not len(varied):
            self._length[tree, node] = depth + _path_beyond(np.array([len(rows)]))[0]
            return
        column = rng.choice(varied)
        value = rng.uniform(rows[:, column].min(), rows[:, column].max())
        self._column[tree, node], self._value[tree, node] = column, value
        right = rows[:, column] > value
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter a row's mean path, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, length in zip(self._column, self._value, self._length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self._depth):
                split = column[node]
                node = np.where(split < 0, node,
                                2 * node + 1 + (rows[every, np.maximum(split, 0)] > value[node]))
            total += length[node]
        return 2 ** (-total / len(self._column) / self._typical)


def _path_beyond(n: np.ndarray) -> np.ndarray:
    """Mean path length that random splits of n rows would still need."""
    n = n.astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


def _statistics(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    names = COUNTS if model else COUNTS + RULES

    def measure(batches):
        for part, data, offsets in chunks(batches):
            found = text_statistics(data, offsets)
            columns = {"doc_id": part.column("doc_id")} | {n: found[n] for n in names}
            if model:
                columns["anomaly"] = model.score(np.column_stack([found[n] for n in RULES]))
            yield pa.record_batch(columns)

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in COUNTS),
                        *(("anomaly double",) if model else (f"{n} double" for n in RULES))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


@dataclass
class QualityModel:
    """A forest over the statistics and the highest score that passes."""

    forest: IsolationForest
    threshold: float

    def score(self, rules: np.ndarray) -> np.ndarray:
        return self.forest.score(np.log(rules + LEAST_SHARE))


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      labelled: int = LABELLED_DOCUMENTS) -> QualityModel | None:
    """Fits forest and threshold; None if no document that passes the fixed rules is labelled good.

    Uses at most `labelled` rows of `labels` (doc_id, quality 0 or 1), chosen by
    a hash of the id. Half of them grow the trees. The threshold is the score
    that parts good from poor in the other half with the fewest errors, halfway
    to the next score above it, or the highest of the good ones if none is poor.
    """
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    chosen = labels.sparkSession.createDataFrame(sample.toPandas(), sample.schema)
    rows = (_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id"))
            .where(~_base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas())
    rules, good = rows[list(RULES)].to_numpy(), rows.quality.to_numpy() == 1
    if not good.any():
        return None
    # Every other row of each kind, so that both halves hold both kinds where there are two of each.
    grow = np.where(good, np.cumsum(good), np.cumsum(~good)) % 2 == 1
    shares = np.log(rules + LEAST_SHARE)
    model = QualityModel(IsolationForest(shares[grow & good], shares[grow & ~good]), 1.0)
    rest = ~grow if (good & ~grow).any() else grow
    fine, poor = np.sort(model.score(rules[rest & good])), np.sort(model.score(rules[rest & ~good]))
    if not len(poor):
        return replace(model, threshold=float(fine[-1]))
    scores = np.unique(np.concatenate([fine, poor]))
    errors = len(fine) - np.searchsorted(fine, scores, side="right") + np.searchsorted(poor, scores, side="right")
    best = errors.argmin()
    return replace(model, threshold=float(scores[best:best + 2].mean()))


def _base_failed(n_words, n_repeat_words):
    """The fixed rules, for columns as well as arrays."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and a verdict for every document.

    Returns doc_id, COUNTS, base_failed, anomaly and kept. n_words counts runs
    of non-space characters and word_chars their characters, n_symbols any of
    #*$%&|<>, n_dup_lines lines equal to an earlier one, n_repeat_words the
    words in 8-word windows that occur twice or more in the text. base_failed
    means under 20 words or over 30% of them repeated. Others are kept unless
    the forest finds their shares of symbols, echoed words, capitals and
    punctuation anomalous; without labels all are. A null
    text has no words. `docs` needs doc_id and text; other columns are ignored.
    """
    model = fit_quality_model(docs, labels)
    judged = _statistics(docs, model) if model else _statistics(docs).withColumn("anomaly", F.lit(0.0))
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), "anomaly",
                         (~failed & (F.col("anomaly") <= (model.threshold if model else 1.0))).alias("kept"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, whose text `judge_quality` keeps.

    Each row is judged by its own text, whether its doc_id is null, shared or unique.
    """
    model = fit_quality_model(docs, labels)

    def keep(batches):
        for part, data, offsets in chunks(batches):
            found = text_statistics(data, offsets)
            kept = ~_base_failed(found["n_words"], found["n_repeat_words"])
            if model:
                kept &= model.score(np.column_stack([found[n] for n in RULES])) <= model.threshold
            yield part.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of each document."""
    return judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
