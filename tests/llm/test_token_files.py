import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def odd_texts():
    """Texts made up for the test: marks, blanks and letters in odd places."""
    rng = random.Random(4)
    alphabet = ["the", "Thonnd", "I", "İ", "é", "é", "ſ", "K", "中", "1", "23", "'s", "'", "ll", ".", ",,", "!!", "|", "%%%", " ", " ", "\n", "\t", "\x1c", "\x85", " ", "<|endoftext|>", "_", "́"]
    return ["", " ", "Don't. it's A'S", None, *["".join(rng.choice(alphabet) for _ in range(rng.randrange(40))) for _ in range(400)]]


def test_word_by_word_equals_the_library(definition):
    library, texts = Tokenizer.from_str(definition), [t or "" for t in odd_texts()]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = token_files.WordEncoder(definition)
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_new_words_are_merged_like_the_library(definition, monkeypatch):
    monkeypatch.setattr(token_files, "PORTION", 500)
    monkeypatch.setattr(token_files, "REMEMBERED", 300)
    rng, library = random.Random(2), Tokenizer.from_str(definition)
    letters = "etaoinshrdlu" * 3 + "bcfgjkmpqvwxyzETAIÉñüßµªº÷é"
    words = ["".join(rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 13, 40]))) + rng.choice(["", "", ".", "!?", "." * 12]) for _ in range(3000)]
    texts = [" ".join(words[i : i + 30]) for i in range(0, 3000, 30)]
    ids, counts = token_files.WordEncoder(definition).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_read_back_in_order(spark, definition, tmp_path):
    texts = odd_texts()
    ids = random.Random(1).sample(range(10_000), len(texts))
    path = str(tmp_path / "tokens")
    df = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, part int")
    token_files.write_tokens(df, path, definition, 1, files=5)
    library, start, want = Tokenizer.from_str(definition), 0, {}
    for doc, text in sorted(zip(ids, texts)):
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc] = (start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes()))
        start += len(tokens)
    assert {r[0]: tuple(r[1:]) for r in token_files.token_index(spark, path).collect()} == want
    one = token_files.read_tokens(spark, path, F.col("doc_id") == ids[2]).collect()
    assert [len(r.ids) for r in one] == [want[ids[2]][1]]


def test_empty_table(spark, definition, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, definition, 1)
    assert token_files.token_index(spark, path).collect() == []
