import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import language_model


def plain(rows):
    """The same model from plain dictionaries."""
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    train = [tokens[i] for i, _, known in rows if known]
    single, pairs, context = Counter(), Counter(), Counter()
    for words in train:
        single.update(words)
        pairs.update(zip(["<s>", *words], words))
        context.update(["<s>", *words[:-1]])
    ended, begun = Counter(w for _, w in pairs), {}
    for (v, _), c in pairs.items():
        begun.setdefault(v, Counter())[min(c, 3)] += 1
    total, distinct, types = single.total(), len(single), len(pairs)
    of_counts = [language_model._discounts(*[sum(c == k for c in x.values()) for k in (1, 2, 3, 4)]) for x in (pairs, ended)]
    sizes = Counter(min(c, 3) for c in ended.values())
    rest = sum(of_counts[1][k] * n for k, n in sizes.items()) / types

    def one(w):
        return max(ended[w] - of_counts[1][min(ended[w], 3)], 0) / types + rest / (distinct + 1)

    out = {}
    for i, words in tokens.items():
        score = 0
        for v, w in zip(["<s>", *words], words):
            p = one(w)
            if context[v]:
                c = pairs[v, w]
                share = sum(of_counts[0][k] * n for k, n in begun[v].items()) / context[v]
                p = max(c - of_counts[0][min(c, 3)], 0) / context[v] + share * p
            score += math.log10(p)
        base = sum(math.log10((single[w] + 1) / (total + distinct + 1)) for w in words)
        out[i] = (len(words), sum(single[w] > 0 for w in words), total, pytest.approx(base), pytest.approx(score))
    return out


def test_equals_plain_counting(spark):
    rng = random.Random(8)
    vocabulary = [f"W{i}é" for i in range(40)]
    rows = [(i, " ".join(rng.choice(vocabulary[: rng.randrange(2, 40)]) for _ in range(rng.randrange(50))), i % 4 > 0) for i in range(120)]
    rows += [(900, None, True), (901, "", False), (902, "new words\x0b only", False), (903, rows[5][1], False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    got = language_model.score_texts(df, F.col("known")).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got} == plain(rows)


def test_no_rows_and_nothing_to_learn(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(df.limit(0), F.lit(True)).collect() == []
    got = language_model.score_texts(df, F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3] and all(r.n_known == 0 and r.score <= 0 for r in got)
