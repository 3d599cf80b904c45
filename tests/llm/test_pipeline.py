import random

import corpus_pipeline
import pytest

from salesmart.llm import queries


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Small tables of invented texts."""
    root, rng = tmp_path_factory.mktemp("tables"), random.Random(9)
    syllables = ["ka", "lo", "mi", "ter", "on", "sa", "bri", "ent"]

    def prose(n):
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) + rng.choice(["", "", ",", "."]) for _ in range(n))

    question, passage = prose(25), prose(60)
    docs = [(i, prose(120), "en", f"s{i % 3}", 0) for i in range(40)]
    docs += [(50, docs[3][1], "en", "s1", 0), (51, prose(80) + " " + passage, "en", "s1", 0), (52, passage + " " + prose(90), "en", None, 0)]
    docs += [(53, prose(50) + " " + question + " " + prose(60), None, "s1", 0), (54, "too short", "en", "s1", 0), (55, None, None, None, None)]
    docs += [(i, prose(100).replace(" ", "%% "), "en", "s2", 0) for i in range(56, 70)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, i % 9 == 0) for i in range(30)] + [(56, 0, False)]
    spark.createDataFrame([(a, b, int(c)) for a, b, c in labels], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    pages = [(i, f"http://a{i % 4}.example/en/{i}.html", "") for i in range(30)] + [(99, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return str(root)


def test_every_stage_takes_effect(spark, root):
    got = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, root).collect()}
    assert set(got) == {*range(40), 51, 52}
    assert got[52] < got[51]


@pytest.mark.parametrize("name", ["url_verdicts", "site_quality", "toxicity_scores", "language_model_scores", "token_file_index", "leaked_benchmark_items"])
def test_queries_return_unique_rows(spark, root, name):
    rows = getattr(queries, name)(spark, root).collect()
    assert rows and len({r[0] for r in rows}) == len(rows)
