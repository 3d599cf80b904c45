import random
import re

import numpy as np

from salesmart.llm import rules


def plain(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
        n < 20 or 100 * len(covered) > 30 * n,
    )


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a\n\na\n a", "x " * 9, "x " * 8, "# <b> | é😀 %%"]
    for _ in range(150):
        some = [rng.choice(["a", "b|", "é", "\x0b", "c\n", "d\te"]) for _ in range(rng.randrange(60))]
        texts.append(" ".join(some + some[: rng.randrange(30)]))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in rules.text_counts(df).collect():
        assert tuple(row[n] for n in names) == plain(row.text), row.text


def test_junk_goes_and_clean_texts_stay(spark):
    rng = random.Random(6)
    # Invented prose, and the same words with marks hung on as junk.
    clean = [" ".join(f"{rng.choice('bcdf')}{rng.choice(['ing', 'ed', 'er'])}{rng.randrange(9)}" for _ in range(60)) for _ in range(90)]
    rows = [(i, t if i % 3 else t.replace(" ", "%%% ")) for i, t in enumerate(clean)] + [(None, clean[1]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 90) if i % 3 == 1] + [(None,)], "id long")
    kept = {r.doc_id: r.kept for r in rules.judge(df, trusted).collect() if r.doc_id is not None}
    assert kept == {i: i % 3 > 0 for i in range(90)}


def test_junk_counts_wherever_it_stands(spark):
    rng = random.Random(8)
    # Invented prose; junk is made up of marks within words and before line feeds and tabs.
    clean = [" ".join(f"{rng.choice('bcdf')}{rng.choice(['ing', 'ed', 'er'])}{rng.randrange(9)}" for _ in range(60)) for _ in range(93)]
    spoil = [lambda t: t.replace(" ", "%%%%\n"), lambda t: t.replace(" ", "%%%%\t"), lambda t: re.sub("(?<=[bcdf])(?=[ie])", "%%%%", t)]
    texts = [spoil[i % 3](t) if i < 30 else t for i, t in enumerate(clean)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in rules.judge(df, df.select("doc_id").filter("doc_id >= 30")).collect()}
    assert kept == {i: i >= 30 for i in range(93)}


def test_nothing_trusted_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    none = df.select("doc_id").limit(0)
    assert not rules.likelihood_ratios(df, none).any()
    assert rules.judge(df.limit(0), none).collect() == []
    assert np.isfinite(rules.likelihood_ratios(df, df.select("doc_id"))).all()
