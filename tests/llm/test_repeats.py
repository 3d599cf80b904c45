import random

import pytest

from salesmart.llm import exchange, repeats


def plain(rows, window):
    first = {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for doc, words in split.items():
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return out


@pytest.mark.parametrize("window", [13, 4])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[f"w{rng.randrange(50)}é" for _ in range(rng.randrange(8, 40))] for _ in range(12)]
    rows = [(5, None), (6, ""), (7, "  \x0b "), (8, "a b"), (9, " ".join(["x"] * 40)), (3, "\n".join(["x"] * 20))]
    for i in range(10, 90):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"u{rng.randrange(10**6)}" for _ in range(20)]
        rows.append((i * 7 % 1000 - 50, rng.choice([" ", "\n", "\t "]).join(words)))
    df = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeats.drop_repeats(df, window=window).collect()}
    assert got == plain(rows, window)


def test_same_and_missing_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.drop_repeats(df).collect())
    assert got == [("4", 0), ("4", 0), ("None", 20), ("None", 20)]
    assert repeats.drop_repeats(df.limit(0)).collect() == []


def test_packing_keeps_low_bytes():
    import numpy as np

    values = np.array([0, 1, 2**32 - 1, 2**40 + 5], np.uint64)
    assert exchange.unpack(exchange.pack(values, 8), 8).tolist() == values.tolist()
    assert exchange.unpack(exchange.pack(values, 4), 4).tolist() == [0, 1, 2**32 - 1, 5]
