import random

from salesmart.llm import toxicity

INSULTS = ["blockhead", "nincompoop", "numbskull"]


def invented(n, seed, insults=INSULTS, times=3):
    """Texts made up for the test; every third contains some of the insults."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "on", "sa", "bri", "ent"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(30, 300))]
        for _ in range(times * (i % 3 == 0)):
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_finds_held_out_toxic_texts(spark):
    df = spark.createDataFrame(invented(600, 1), "doc_id long, text string, toxic int")
    model = toxicity.fit_from(df.drop("toxic"), df.select("doc_id", "toxic"))
    fresh = spark.createDataFrame(invented(300, 2), "doc_id long, text string, toxic int")
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in toxicity.score(fresh, model).collect()]
    assert len(right) == 300 and sum(right) >= 0.95 * 300


def test_learns_every_expression_however_many_there_are():
    # Made-up expressions, each in some seventeen texts.
    rng = random.Random(3)
    many = ["".join(rng.choices("bcdfghjkmpquvwxyz", k=rng.randrange(6, 12))) for _ in range(120)]
    known, fresh = invented(6000, 4, many, 1), invented(900, 5, many, 1)
    toxic, ordinary = ([text for _, text, label in known if label == c] for c in (1, 0))
    scores = toxicity.fit(toxic, ordinary[:2000], 1 / 3).score([text.encode() for _, text, _ in fresh])
    found = {c: sum(s >= 0.5 for s, r in zip(scores, fresh, strict=True) if r[2] == c) for c in (0, 1)}
    assert found[1] >= 0.9 * 300 and found[0] <= 0.01 * 600


def test_ordinary_strings_come_from_ordinary_texts():
    # Invented texts: the ordinary ones have the word's beginning and ending only.
    assert toxicity.ordinary_parts(["blockhead"], ["a blockhead"] * 9, ["a blocked road"] * 9) == ["block\0ad"]


def test_odd_rows_get_a_probability(spark):
    df = spark.createDataFrame([(1, None, 3.0), (1, "", 3.0), (None, "x" * 200_000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit_from(df, labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score(df, model).collect())
    assert toxicity.score(df.limit(0), toxicity.fit([], [], 0.1)).collect() == []


def test_windows_cover_the_text():
    text = bytes(range(97, 123)) * 20
    joined = toxicity.windows(text)
    assert all(any(text[i : i + toxicity.OVERLAP] in w for w in joined) for i in range(len(text) - toxicity.OVERLAP))
