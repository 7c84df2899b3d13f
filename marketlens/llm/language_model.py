"""Identifies the language of documents by logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.text import mix

#: The classifier learns from at most so many documents of each language.
DOCUMENTS_PER_LANGUAGE = 400
#: n-grams of one to NGRAM characters share this many features by hash.
NGRAM, FEATURES = 3, 1 << 14
#: Cells of the count matrix made at once.
_CELLS = 1 << 21

UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


_letter_table: list[np.ndarray] = []


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of the letter n-grams of each text, and which texts have letters.

    Anything but a letter counts as a space, so symbols and digits say nothing.
    """
    if not _letter_table:
        _letter_table.append(_letters())
    lower = [(text or "").lower() for text in texts]
    sizes = np.array([len(t) + 1 for t in lower])
    codes = np.frombuffer(" ".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letter_table[0][codes]
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    # Of several spaces in a row one is enough.
    keep = letter | np.append(True, letter[:-1])
    codes, owner, letter = codes[keep], owner[keep], letter[keep]
    counts = np.zeros(len(texts) * FEATURES, np.int64)
    gram = np.zeros(len(codes), np.uint64)
    for n in range(NGRAM):
        gram = gram[:len(codes) - n] * np.uint64(1 << 21) + codes[n:]
        inside = owner[:len(gram)] == owner[n:]
        bucket = (mix(gram + np.uint64(n)) % np.uint64(FEATURES)).astype(np.int64)
        counts += np.bincount((owner[:len(gram)] * FEATURES + bucket)[inside], minlength=len(counts))
    return counts.reshape(len(texts), FEATURES), np.bincount(owner, letter, len(texts)) > 0


def _counted(batches):
    """Groups of rows with their counts, a bounded matrix at a time."""
    step = max(1, _CELLS // FEATURES)
    for batch in batches:
        for low in range(0, batch.num_rows, step):
            part = batch.slice(low, step)
            yield part, *ngram_counts(part.column("text").to_pylist())


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(1e-12, np.linalg.norm(weights, axis=1, keepdims=True))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each feature, over all rows, and the number of texts."""

    def count(batches):
        total, rows = np.zeros(FEATURES, np.int64), 0
        for part, counts, has_letters in _counted(batches):
            total += (counts > 0).sum(axis=0)
            rows += int(has_letters.sum())
        held = np.flatnonzero(total)
        yield pa.record_batch({"feature": np.append(held, -1), "n": np.append(total[held], rows)})

    found = (docs.select("text").mapInArrow(count, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    frequencies = np.zeros(FEATURES, np.int64)
    real = found[found.feature >= 0]
    frequencies[real.feature] = real.n
    return frequencies, int(found.n[found.feature < 0].sum())


class FollowTheLeader:
    """Multinomial logistic regression by FTRL-proximal with an elastic-net penalty.

    The L1 part keeps weights at exactly zero until the evidence exceeds it.
    """

    def __init__(self, features: int, classes: int, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self._z = np.zeros((features, classes))
        self._n = np.zeros((features, classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self._z[rows], self._n[rows]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1)
                        / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        error = softmax((values @ weights)[None])[0]
        error[label] -= 1
        gradient = values[:, None] * error
        n = self._n[index]
        grown = n + gradient ** 2
        self._z[index] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self._n[index] = grown


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which held-back labels are likeliest."""
    steps = np.geomspace(0.01, 10, 121)
    rows = np.arange(len(labels))
    losses = [-np.log(np.maximum(1e-300, softmax(logits / t)[rows, labels])).mean() for t in steps]
    return float(steps[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language number and its probability, per row of counts."""
        chances = softmax(_tf_idf(counts, self.idf) @ self.weights / self.temperature)
        best = chances.argmax(axis=1)
        return best, chances[np.arange(len(best)), best]


def fit_language_model(examples: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE,
                       rounds: int = 3) -> LanguageModel | None:
    """Learns from rows (doc_id, text, lang); None if no text has a language.

    Document frequencies cover all examples. The regression learns from at most
    `per_language` documents of each language, chosen by a hash of the id; every
    fifth of them is kept back to set the temperature.
    """
    examples = examples.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    frequencies, rows = document_frequencies(examples)
    idf = np.log((1 + rows) / (1 + frequencies)) + 1
    order = F.xxhash64("doc_id")
    # The hash first leaves about twice the wanted number of ids, so that no task ranks a whole language.
    shares = examples.groupBy("lang").agg((F.lit(2 * per_language + 50) / F.count("*")).alias("share"))
    chosen = (examples.select("doc_id", "lang").join(F.broadcast(shares), "lang")
              .where(order / F.lit(2.0 ** 64) + 0.5 <= F.col("share")).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
              .where(F.col("place") <= per_language))
    chosen = examples.sparkSession.createDataFrame(chosen.toPandas(), chosen.schema)

    def sparse(batches):
        for part, counts, _ in _counted(batches):
            held = [np.flatnonzero(row) for row in counts]
            yield pa.record_batch({
                "lang": part.column("lang"), "place": part.column("place"),
                "feature": pa.array([h.astype(np.int16) for h in held], pa.list_(pa.int16())),
                "n": pa.array([row[h].astype(np.int32) for row, h in zip(counts, held)],
                              pa.list_(pa.int32()))})

    sample = (examples.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang", "place")
              .mapInArrow(sparse, "lang string, place int, feature array<smallint>, n array<int>")
              .toPandas().sort_values(["place", "lang"], ignore_index=True))
    if sample.empty:
        return None
    languages = sorted(sample.lang.unique())
    labels = np.searchsorted(languages, sample.lang)
    leader = FollowTheLeader(FEATURES, len(languages))
    texts = []
    for feature, n in zip(sample.feature, sample.n):
        index = np.asarray(feature, np.int64)
        values = np.log1p(np.asarray(n)) * idf[index]
        texts.append((index, values / max(1e-12, np.linalg.norm(values))))
    kept_back = np.arange(len(texts)) % 5 == 4
    for _ in range(rounds):
        for (index, values), label in zip((t for t, k in zip(texts, kept_back) if not k), labels[~kept_back]):
            leader.learn(index, values, label)
    weights = leader.weights()
    logits = np.array([values @ weights[index] for index, values in texts])
    check = kept_back if kept_back.any() else ~kept_back
    return LanguageModel(languages, idf, weights, fit_temperature(logits[check], labels[check]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predicted language of every text: doc_id, lang_pred and score from 0 to 1.

    Reads the text alone. A null text or one without a letter is UNDETERMINED
    with score 0, and so is every text without a model.
    """

    def predict(batches):
        names = np.array([*model.languages, UNDETERMINED]) if model else np.array([UNDETERMINED])
        for part, counts, has_letters in _counted(batches):
            best, score = model.predict(counts) if model else (np.zeros(len(counts), int), np.zeros(len(counts)))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "lang_pred": pa.array(names[np.where(has_letters, best, len(names) - 1)].tolist()),
                "score": np.where(has_letters, score, 0.0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
