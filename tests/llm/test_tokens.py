import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm.pair_merging import SPLIT_PATTERN
from marketlens.llm.token_counts import TokenCounter, count_tokens
from marketlens.llm.token_ids import Vocabulary, decode_ids, encode_texts

COUNTS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

ODD = [None, "", " ", "\n\n  x", "a", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "don't we'll I'M",
       "été—日本語🙂 ١٢٣ ½", "ab" * 3000, "=" * 700, "   　 a", "a\x00b\x1c\x85c", "é" * 9]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x250), rng.randrange(0x4E00, 0x9000),
                                          32, 101, 116])) for _ in range(rng.randrange(300))) for _ in range(300)]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_equal_the_library():
    tokenizer = Tokenizer.from_file(COUNTS)
    with open(COUNTS, "rb") as file:
        counter = TokenCounter(file.read())
    for text in texts():
        assert counter(text) == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text


def test_ids_equal_the_library(reference):
    with open(RANKS, "rb") as file:
        vocabulary = Vocabulary(file.read())
    assert vocabulary.encode(texts()).to_pylist() == [reference.encode_ordinary(t or "") for t in texts()]


def test_round_trip_of_documents(documents, document_rows, no_documents, reference):
    rows = {r.doc_id: r for r in decode_ids(encode_texts(documents, RANKS), RANKS).collect()}
    for i, text in document_rows:
        assert list(rows[i].ids) == reference.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert decode_ids(encode_texts(no_documents, RANKS), RANKS).count() == 0


def test_counts_of_documents(documents, document_rows, no_documents):
    tokenizer = Tokenizer.from_file(COUNTS)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, COUNTS).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t in document_rows}
    assert count_tokens(no_documents, COUNTS).count() == 0
