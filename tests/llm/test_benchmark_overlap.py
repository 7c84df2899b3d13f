import re

import pytest

from marketlens.llm.benchmark_overlap import BLOCK_BYTES, find_benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, items, window):
    result = {}
    needles = [(str(i), w) for i, t in items if i is not None for w in [WORD.findall(lower(t))] if w]
    for doc, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, w in needles:
            n = min(window, len(w))
            wanted = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
            for s in range(len(words) - n + 1):
                if tuple(words[s:s + n]) in wanted:
                    hit.update(range(s, s + n))
                    found.add(item)
        result[doc] = (len(words), len(hit), sorted(found))
    return result


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_finds_all_windows(spark, documents, document_rows, block_bytes):
    texts = [t for _, t in document_rows if t and len(t) > 300]
    items = [(k, " ".join(t.upper().split(" ")[4:30])) for k, t in enumerate(texts[:40:4])]
    items += [(100, None), (101, ""), (102, "RIVERS"), (103, "café ok"), (104, "never seen " * 9), (None, texts[3]),
              (5, texts[7][:200]), (105, items[1][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"])
             for r in find_benchmark_overlap(documents, benchmark, 10, block_bytes).collect()}
    expected = brute_force(document_rows, items, 10)
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_no_rows(spark, documents, no_documents, document_rows):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_overlap(documents, nothing).where("n_hit = 0").count() == len(document_rows)
    assert find_benchmark_overlap(no_documents, nothing).count() == 0


def test_one_python_process_a_task(spark, documents, capsys):
    benchmark = spark.createDataFrame([(1, "river stone")], "item_id long, text string")
    find_benchmark_overlap(documents, benchmark).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
