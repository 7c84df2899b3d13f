"""Aligns the tokens of two tokenizers, and counts which ids go together.

Where tokens of both end at the same byte, a text is cut into groups. The tokens
of one group spell the same bytes, so each of one tokenizer is linked to each of
the other; how many documents link two ids tells how the vocabularies map.

All texts of a batch are aligned at once: the ends of one tokenizer's tokens are
marked on the bytes, and looked up at the ends of the other's.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from marketlens.llm.corpus_values import RARE, CommonValues, add_rare_values
from marketlens.llm.tables import read_table
from marketlens.llm.text import ranges, text_bytes
from marketlens.session import fresh_folder

#: Pieces of text whose ids a Python worker remembers for each tokenizer; it starts afresh when full.
REMEMBERED_PIECES = 150_000
#: Texts encoded at once, and tokens whose bytes are compared at once: they bound what a worker holds.
TEXTS_AT_ONCE, TOKENS_AT_ONCE = 64, 1 << 17
#: Bytes of text aligned at once.
ALIGNED_BYTES = 1 << 21
#: Groups with more links than this are reduced to distinct ids before their links are listed.
LARGE_GROUP = 64


class Encoder:
    """Token ids of texts, encoding every distinct piece of text once.

    `split` cuts a text where no token can reach over; `encode` takes its pieces.
    """

    def __init__(self, split, encode, tokens: list[bytes]):
        self._split, self._encode = split, encode
        self.sizes = np.array([len(token) for token in tokens])
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        found = []
        for low in range(0, len(texts), TEXTS_AT_ONCE):
            pieces = [self._split(text) for text in texts[low:low + TEXTS_AT_ONCE]]
            new = list(set(chain.from_iterable(pieces)).difference(self._known))
            for piece, ids in zip(new, self._encode(new)):
                self._known[piece] = array("i", ids).tobytes()
            found += [b"".join(map(self._known.__getitem__, some)) for some in pieces]
        return np.frombuffer(b"".join(found), np.int32), np.array([len(some) // 4 for some in found], np.int64)

    def spells(self, ids: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Positions at which the ids' bytes, as many as `data`, differ from it."""
        ends, found = np.append(0, np.cumsum(self.sizes[ids])), []
        for low in range(0, len(ids), TOKENS_AT_ONCE):
            some = ids[low:low + TOKENS_AT_ONCE]
            own = self._bytes[ranges(self._starts[some], self.sizes[some])]
            found.append(ends[low] + np.flatnonzero(own != data[ends[low]:ends[low] + len(own)]))
        return np.concatenate(found) if found else np.zeros(0, np.int64)


#: White space with other characters than these may be cut within, so such texts are one piece.
_WORDS = re.compile(r"[ \t\r\n]*+(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])|[^ \t\r\n]+)|[ \t\r\n]+")
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACED = re.compile(" +[^ ]*")


def _words(text: str) -> list[str]:
    """Words with the white space before them, and what follows their letters.

    No token reaches from a word into a space, or from a letter into a mark.
    """
    return [text] if _OTHER_SPACE.search(text) else _WORDS.findall(text)


def _spaced(text: str) -> list[str]:
    """Words with the spaces before them, but for one space."""
    if "  " in text or text[-1:] == " ":
        return [piece[1:] for piece in _SPACED.findall(text)]
    return text[1:].split(" ") if text else []


@lru_cache(maxsize=1)
def byte_level_encoder(definition: bytes) -> Encoder:
    """A byte-level BPE tokenizer file; special tokens' strings are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    model = Tokenizer.from_str(definition.decode())
    model.encode_special_tokens = True
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    byte = {chr(b if b in printable else next(others)): b for b in range(256)}
    tokens = [bytes(byte[c] for c in model.id_to_token(i))
              for i in range(model.get_vocab_size(with_added_tokens=False))]
    return Encoder(_words, lambda texts: (e.ids for e in model.encode_batch_fast(
        texts, add_special_tokens=False)), tokens)


@lru_cache(maxsize=1)
def piece_encoder(definition: bytes) -> Encoder:
    """A sentencepiece model. Texts come with the leading space that it adds by itself.

    Its pieces hold spaces at the front alone, so what a space begins is encoded by itself.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)

    def spelled(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> list[list[int]]:
        # The model adds no space to an empty text, so a last space needs its own piece.
        return [ids or [space] for ids in model.encode(texts, num_threads=1)]

    space = model.piece_to_id("▁")
    return Encoder(_spaced, encode, [spelled(i) for i in range(model.get_piece_size())])


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both tokenizations end at the same byte: one past the A token and past the B token.

    `ends` are the tokens' end positions, text after text; both tokenizations of a text
    end together, and no token is empty. Cuts come in order of position.
    """
    cuts = []
    for ends, others in ((ends_a, ends_b), (ends_b, ends_a)):
        marked = np.zeros(others[-1] + 1 if len(others) else 0, bool)
        marked[others] = True
        cuts.append(np.flatnonzero(marked[ends]) + 1)
    return tuple(cuts)


def links(ids_a: np.ndarray, sizes_a: np.ndarray, ids_b: np.ndarray,
          sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, A id, B id and times of all links; `sizes` are the groups' tokens.

    Equal tokens of a large group are listed once, so that a long run of one
    character doesn't take the square of its length.
    """
    large = sizes_a * sizes_b > LARGE_GROUP
    found = []
    for some in (~large, large):
        groups, sides = np.flatnonzero(some), []
        for ids, sizes in ((ids_a, sizes_a), (ids_b, sizes_b)):
            first = np.cumsum(sizes) - sizes
            own, times = ids[ranges(first[groups], sizes[groups])], np.ones(sizes[groups].sum(), np.int64)
            owner = np.repeat(np.arange(len(groups)), sizes[groups])
            if some is large:
                keys, times = np.unique(owner << 32 | own, return_counts=True)
                owner, own = keys >> 32, keys & 0xFFFFFFFF
            sides.append((own, times, np.bincount(owner, minlength=len(groups))))
        (own_a, times_a, n_a), (own_b, times_b, n_b) = sides
        per_a = np.repeat(n_b, n_a)  # each A token meets all B tokens of its group
        at_a = np.repeat(np.arange(len(own_a)), per_a)
        at_b = ranges(np.repeat(np.cumsum(n_b) - n_b, n_a), per_a)
        found.append((np.repeat(groups, n_a * n_b), own_a[at_a], own_b[at_b], times_a[at_a] * times_b[at_b]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


@lru_cache(maxsize=2)
def decimals(bits: int) -> np.ndarray:
    """The digits of all numbers of so many bits, one row each, led by zero bytes."""
    numbers, width = np.arange(1 << bits)[:, None], len(str(1 << bits))
    powers = 10 ** np.arange(width - 1, -1, -1)
    return np.where((numbers >= powers) | (powers == 1), numbers // powers % 10 + ord("0"), 0).astype(np.uint8)


def written_groups(ids_a: np.ndarray, sizes_a: np.ndarray, ids_b: np.ndarray, sizes_b: np.ndarray,
                   groups: np.ndarray) -> pa.Array:
    """The texts' groups as `a1,a2|b1;a3|b2,b3`; `groups` is the number of groups in each text."""
    group = np.concatenate([np.repeat(np.arange(len(s)), s) for s in (sizes_a, sizes_b)])
    marks = np.full(len(group), ord(","), np.uint8)
    last_a, last_b = np.cumsum(sizes_a) - 1, len(ids_a) + np.cumsum(sizes_b) - 1
    marks[last_a], marks[last_b] = ord("|"), ord(";")
    ends = np.cumsum(groups)
    marks[last_b[ends[groups > 0] - 1]] = 0
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([ids_a, ids_b])[order]
    digits = decimals(int(ids.max(initial=0)).bit_length())
    cells = np.empty((len(ids), digits.shape[1] + 1), np.uint8)
    cells[:, :-1], cells[:, -1] = digits[ids], marks[order]
    lengths = np.append(0, np.cumsum(np.count_nonzero(cells, axis=1)))
    tokens = np.append(0, np.cumsum(sizes_a + sizes_b))[np.append(0, ends)]
    return pa.Array.from_buffers(pa.large_binary(), len(groups), [
        None, pa.py_buffer(lengths[tokens]), pa.py_buffer(cells[cells > 0])])


def align_texts(texts: pa.Array, a: Encoder, b: Encoder) -> dict:
    """Columns n_a, n_b, n_groups, n_links, groups, pairs (a << 32 | b, ascending) and times of each text."""
    rows = len(texts)
    whole = [" " + text if text else "" for text in texts.to_pylist()]
    data, borders = text_bytes(pa.array(whole, pa.large_string()))
    sides = []
    alike = np.ones(rows, bool)
    for encoder in (a, b):
        ids, counts = encoder(whole)
        ends = np.append(0, np.cumsum(encoder.sizes[ids]))
        own = np.diff(ends[np.append(0, np.cumsum(counts))])
        alike &= own == np.diff(borders)
        sides.append([encoder, ids, counts, own])
    for encoder, ids, counts, own in sides:  # bytes can be compared where the lengths agree
        kept, given = np.repeat(alike, counts), np.repeat(alike, np.diff(borders))
        differs = encoder.spells(ids[kept], data[given])
        texts_kept, ends = np.flatnonzero(alike), np.cumsum(own[alike])
        alike = alike.copy()
        alike[texts_kept[np.searchsorted(ends, differs, side="right")]] = False
    (ids_a, counts_a), (ids_b, counts_b) = (
        (ids[np.repeat(alike, counts)], np.where(alike, counts, 0)) for _, ids, counts, _ in sides)
    cuts_a, cuts_b = common_ends(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    text = np.searchsorted(np.cumsum(counts_a), cuts_a, side="left")
    n_groups = np.bincount(text, minlength=rows)
    group, own_a, own_b, times = links(ids_a, sizes_a, ids_b, sizes_b)
    # One number for text, A id and B id sorts faster than three.
    kinds_a, kinds_b = len(a.sizes), len(b.sizes)
    key = (text[group] * kinds_a + own_a) * kinds_b + own_b
    order = np.argsort(key)
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    owner, pair = np.divmod(key[first], kinds_a * kinds_b)
    pair = pair // kinds_b << 32 | pair % kinds_b
    offsets = pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32())
    return {"n_a": counts_a, "n_b": counts_b, "n_groups": n_groups,
            "n_links": np.bincount(text, sizes_a * sizes_b, rows).astype(np.int64),
            "groups": written_groups(ids_a, sizes_a, ids_b, sizes_b, n_groups),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))}


ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups binary, "
           "pairs array<bigint>, times array<bigint>")


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligned tokens of each text, as rows of ALIGNED.

    Tokenizer A is the tokenizers file `byte_level`, B the sentencepiece model
    `pieces`; each encodes the text after a space. A text that is null or empty, or that
    either doesn't spell byte by byte, has no tokens. `row` numbers the rows;
    `pairs` are the distinct linked ids as a << 32 | b, and `times` their links.
    """
    definitions = Path(byte_level).read_bytes(), Path(pieces).read_bytes()

    def align(batches):
        a, b = byte_level_encoder(definitions[0]), piece_encoder(definitions[1])
        for batch in batches:
            _, borders = text_bytes(batch.column("text"))
            low = 0
            while low < batch.num_rows:
                high = int(np.searchsorted(borders, borders[low] + ALIGNED_BYTES, side="right")) - 1
                part = batch.slice(low, max(1, high - low))
                low += part.num_rows
                yield pa.record_batch({"row": part.column("row"), "doc_id": part.column("doc_id"), **{
                    name: column.cast(pa.binary()) if name == "groups" else column
                    for name, column in align_texts(part.column("text"), a, b).items()}})

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows (key, uses, count_sum, n_best): how many documents link two ids, and is it the A id's best?

    `uses` and `count_sum` are both that number; ties are all best, 1 rather than 0.
    """
    counts = aligned.select(F.explode("pairs").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("uses"))
    a = F.shiftright("key", 32)
    best = counts.groupBy(a.alias("a")).agg(F.max("uses").alias("most"))
    return counts.withColumn("a", a).join(best, "a").select(
        "key", "uses", F.col("uses").alias("count_sum"), (F.col("uses") == F.col("most")).cast("long").alias("n_best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds n_best and count_sum to each row of ALIGNED: the links' values by `counts`, added up."""
    names = ["n_best", "count_sum"]
    uses = counts.agg(F.sum("uses")).first()[0] or 0
    common = CommonValues(counts, uses, names)

    def weigh(batches):
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(pairs.offsets.to_numpy()))
            sums, rare = common(pairs.flatten().to_numpy(), times.flatten().to_numpy(), owner, batch.num_rows)
            yield pa.record_batch({"row": batch.column("row"), **sums, "rare": rare,
                                   **{c: batch.column(c) for c in others}})

    others = [c for c in aligned.columns if c not in ("row", "pairs", "times")]
    types = dict(aligned.dtypes)
    found = aligned.mapInArrow(weigh, f"row bigint, n_best bigint, count_sum bigint, rare {RARE}, "
                               + ", ".join(f"{c} {types[c]}" for c in others))
    return add_rare_values(found, counts, names)


def tokenizer_alignment(spark: SparkSession, sf_dir: str, byte_level: str | None = None,
                        pieces: str | None = None) -> DataFrame:
    """Groups and links of each document's tokens, and how usual its links are in the corpus."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    out = fresh_folder(spark, "alignment")
    aligned = align_documents(read_table(spark, sf_dir, "documents"),
                              byte_level or os.path.join(folder, "byte_bpe_50k.json"),
                              pieces or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned.select(*(c for c in aligned.columns if c != "groups"), digest).write.parquet(f"{out}/texts")
    aligned = spark.read.parquet(f"{out}/texts")
    count_links(aligned).write.parquet(f"{out}/links")
    return weigh_links(aligned, spark.read.parquet(f"{out}/links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
