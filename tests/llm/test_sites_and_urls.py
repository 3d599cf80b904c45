import random

from salesmart.llm import sites, urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_parts_of_urls(spark):
    cases = {
        "http://Blog.Example.NET/en/1?x#y": ("blog.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "x://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "http://w.org/fr/://net/": ("w.org", "/fr/://net/", "org/fr/", "allow"),
        "http://w.net?/en/": ("w.net", "", None, "allow"),
        "//w.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, None, "x") for u in cases], "url string, bad int, host string")
    got = urls.filter_urls(df, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert urls.filter_urls(df.limit(0), RULES).collect() == []


def test_bad_templates_are_blocked(spark):
    rows = []
    for i in range(400):
        kind = ("news", "offers", "blog")[i % 3]
        rows.append((f"http://shop.example/{kind}/{i}", int(kind == "offers" and i % 10 > 0) if i % 2 else None))
    rows += [(f"http://shop.example/slug-{chr(97 + i % 26) * (i // 26 + 1)}", 0) for i in range(60)]
    got = urls.filter_urls(spark.createDataFrame(rows, "url string, bad int"), {}).collect()
    assert len(got) == len(rows)
    assert {r.url.split("/")[3] for r in got if r.verdict == "block"} == {"offers"}


def test_bad_sections_are_told_apart_at_any_depth(spark):
    rows = [(f"http://shop.example/a/b/c/d/e/{('news', 'casino')[i % 2]}/{i}", i % 2) for i in range(200)]
    rows.append(("http://shop.example" + "/x" * 900, 0))
    got = urls.filter_urls(spark.createDataFrame(rows, "url string, bad int"), {}).collect()
    assert len(got) == len(rows) and all((r.verdict == "block") == (r.bad == 1) for r in got)


def test_sites_pull_their_documents(spark):
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        bad_site = i % 4 == 0
        good = rng.random() > (0.9 if bad_site else 0.05)
        # Invented texts; bad ones carry symbols.
        text = " ".join(rng.choice("abcdefgh") * rng.randrange(2, 7) + ("" if good else rng.choice(["%%", "|", ""])) for _ in range(40))
        rows.append((i, text, "bad.example" if bad_site else f"s{i % 40}.example", None))
        if i % 3:
            labels.append((i, int(good)))
    rows += [(1000, None, None, "x"), (None, "a few plain words", "bad.example", None), (1001, "same few plain words", "bad.example", None), (1002, "same few plain words", "s1.example", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in sites.score_quality(df, known).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    right = [got[i].kept == (q == 1) for i, q in labels]
    assert sum(right) >= 0.95 * len(right)
    assert got[1001].score < got[1002].score and got[1001].text_score == got[1002].text_score
    assert sites.score_quality(df.limit(0), known).collect() == []
