import base64
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from salesmart.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    """Texts made up for the test: odd blanks, scripts, long runs and random characters."""
    rng = random.Random(3)
    alphabet = "aeiou thnd'sS.,!  \n\t\r\x0b\x1c\x85\xa0éßñ中文字😀́‍12٣½_<|endoftext|>"
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", " ", "don't", "a" * 3000, "=" * 700, "ab" * 400, " " * 999 + "x", "thethethe" * 50, *made, *made[:9]]


def test_equals_the_reference_tokenizer(spark, ranks):
    texts = odd_texts()
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, ids string").repartition(3)
    rows = bpe.decode(bpe.encode(df, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.n] or ""
        assert row.ids == known.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()


def test_memory_stays_near_the_size_of_the_texts(ranks):
    texts = ["one two three four five six seven eight "] * 200_000
    encoder, decoder = bpe.Encoder(ranks), bpe.Decoder(ranks)
    tracemalloc.start()
    ids, counts = encoder.encode(texts)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.reset_peak()
    data, bound = decoder.decode(ids)
    assert tracemalloc.get_traced_memory()[1] < 130_000_000
    tracemalloc.stop()
    assert len(ids) == counts.sum() == len(bound) - 1
    assert np.array_equal(data, np.frombuffer("".join(texts).encode(), np.uint8))


def test_empty_table(spark, ranks):
    df = spark.createDataFrame([], "text string")
    assert bpe.decode(bpe.encode(df, ranks), ranks).collect() == []


def test_reads_rank_files(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"ab") + b" 1\n")
    assert bpe.read_ranks(str(path)) == {b"a": 0, b"ab": 1}
