from marketlens.llm.preferences import format_preferences

SCHEMA = ("pair_id long, chosen array<struct<role:string,content:string>>, "
          "rejected array<struct<role:string,content:string>>, prompt string")


def render(turns):
    return "".join(f"<|im_start|>{r or ''}\n{c or ''}<|im_end|>\n" for r, c in turns)


def brute_force(chosen, rejected):
    chosen, rejected, n = chosen or [], rejected or [], 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    parts = [(render(t[n:]), [c + "<|im_end|>\n" for r, c in t[n:] if r == "assistant"])
             for t in (chosen, rejected)]
    return n, render(chosen[:n]), parts, all(learn for _, learn in parts)


def test_prefix_completions_and_masks(spark):
    # Conversations made up for the test.
    u, a, b = ("user", "Hi ü🙂"), ("assistant", "Hello"), ("assistant", "Go away")
    rows = [([u, a], [u, b]), ([u, a, u, a], [u, a, u, b, u, a]), ([u, a], [u, a]), ([u, a], [u]), ([a], [b]),
            ([], [u, a]), (None, [u, a]), (None, None), ([("user", None), a], [("user", None), b]),
            ([(None, "x"), a], [(None, "x"), b]), ([("system", "be kind"), u, a], [u, a]), ([u, a, b], [u, a, a, b])]
    pairs = spark.createDataFrame([(i, c, r, "clash") for i, (c, r) in enumerate(rows)], SCHEMA)
    found = {row.pair_id: row for row in format_preferences(pairs).collect()}
    assert len(found) == len(rows)
    for i, (chosen, rejected) in enumerate(rows):
        n, prompt, parts, usable = brute_force(chosen, rejected)
        row = found[i]
        assert (row.n_shared_turns, row.prompt, row.usable) == (n, prompt, usable)
        for side, (text, learn) in zip((row.chosen, row.rejected), parts):
            assert side.text == text
            assert [text[s.first:s.end] for s in side.learn] == learn


def test_no_rows_and_no_python(spark):
    result = format_preferences(spark.createDataFrame([], SCHEMA))
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
