"""Aligned tokens equal those found with sets of positions, and the tokenizer libraries' own ids."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import corpus_values
from marketlens.llm.token_alignment import (align_documents, common_ends, count_links, tokenizer_alignment,
                                            weigh_links)

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Texts made up for the test: odd spaces, special tokens' strings, runs, bytes without a piece, very long.
ODD = [None, "", " ", "   \n  x", "a▁b", "<|endoftext|> </s><s>", "=" * 3000, "🙂é—日本語 ½", "ab" * 900, "\x00\x01 �",
       "don't  stop", "x   ", "wood " * 120_000]


def spelled(tokenizer, model):
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    byte = {chr(b if b in printable else next(others)): b for b in range(256)}
    return (lambda i: bytes(byte[c] for c in tokenizer.id_to_token(i)),
            lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode())


def brute(texts):
    tokenizer, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    spell = spelled(tokenizer, model)
    found, documents = [], Counter()
    for text in texts:
        sides = [tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)] if text else [[], []]
        pieces = [[s(i) for i in ids] for s, ids in zip(spell, sides)]
        if any(b"".join(p) != (" " + (text or "")).encode() for p in pieces):
            sides, pieces = [[], []], [[], []]
        ends = [[0], [0]]
        for side, some in zip(ends, pieces):
            for piece in some:
                side.append(side[-1] + len(piece))
        shared = sorted(set(ends[0]) & set(ends[1]))
        at = [[side.index(cut) if len(side) < 5000 else None for cut in shared] for side in ends]
        if None in at[0] + at[1]:
            place = [{cut: i for i, cut in enumerate(side)} for side in ends]
            at = [[p[cut] for cut in shared] for p in place]
        groups = [(sides[0][a:b], sides[1][c:d]) for a, b, c, d in zip(at[0], at[0][1:], at[1], at[1][1:])]
        links = Counter()
        for a, b in groups:
            for i, n in Counter(a).items():
                for j, m in Counter(b).items():
                    links[i, j] += n * m
        documents.update(links.keys())
        found.append((sides, groups, links))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = []
    for sides, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((len(sides[0]), len(sides[1]), len(groups), sum(links.values()),
                     sum(n for k, n in links.items() if documents[k] == best[k[0]]),
                     sum(n * documents[k] for k, n in links.items()),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("most", [1, 300, 1 << 18])
def test_equals_brute_force(spark, document_rows, scratch, monkeypatch, most):
    """Also where only few links count as common, and with repeated and missing ids."""
    monkeypatch.setattr(corpus_values.CommonValues.__init__, "__defaults__", (most,))
    texts = ODD + [text for _, text in document_rows] + ["twice", "twice"]
    ids = [None, *range(len(texts) - 3), 5, 5]
    rows = list(zip(ids, texts, ["x"] * len(ids)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a string").repartition(3)
    align_documents(docs, *FILES).write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    found = weigh_links(aligned, count_links(aligned)).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    got = Counter((r.doc_id, *(r[c] for c in columns),
                   hashlib.sha256(bytes(r.groups)).hexdigest() if r.n_a else "") for r in found)
    assert got == Counter((i, *r) for i, r in zip(ids, brute(texts)))


def test_of_a_table(spark, documents, document_rows, no_documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in tokenizer_alignment(spark, scratch).collect()}
    assert found == {i: r for (i, _), r in zip(document_rows, brute([text for _, text in document_rows]))}
    no_documents.write.parquet(f"{scratch}/none/documents.parquet")
    assert tokenizer_alignment(spark, f"{scratch}/none").count() == 0


def test_common_ends():
    cuts = common_ends(np.array([1, 4, 6, 9, 10]), np.array([2, 4, 5, 6, 10]))
    assert [c.tolist() for c in cuts] == [[2, 3, 5], [2, 4, 5]]
    assert [len(c) for c in common_ends(np.zeros(0, np.int64), np.zeros(0, np.int64))] == [0, 0]
