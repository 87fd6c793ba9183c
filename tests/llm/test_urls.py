import random
from collections import Counter
from math import log
from string import ascii_lowercase
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.urls import judge_urls, model_text

ROWS = [(1, "http://WWW.Example.net/en/1?q=2"), (2, "https://a.example.net/de/x#y"), (3, "http://net"), (4, None),
        (5, "no scheme/at all"), (6, "http://blog.example.org/fr/"), (7, "http://notnet.com/"), (7, "http://notnet.com/"),
        (8, "a://b://c/d"), (9, "http://x.com/" + "a" * 5000), (10, "")]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in ROWS], "page_id long, url string, host string")
    return judge_urls(pages).collect()


def test_rules_and_parts(judged):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert len(judged) == len(ROWS)
    assert found[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("a.example.net", "/de/x", "net/", "block")
    assert found[3][:3] == ("net", "", None)  # no path that begins with a slash
    assert found[4][:3] == found[5][:3] == found[10][:3] == ("", "", None)
    assert found[6][2:] == ("org/fr/", "allow")
    assert found[7][2] is None and found[8][:2] == ("b:", "//c/d")
    assert {r.verdict for r in judged} <= {"allow", "block"}


def test_models_tell_the_ruled_urls_apart(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    rows = judge_urls(pages).collect()
    good = [r.score for r in rows if r.rule in ("example.net/en/", "org/fr/")]
    bad = [r.score for r in rows if r.rule in ("net/", "example.com/de/")]
    right = sum(g > b for g in good[:200] for b in bad[:200]) / (len(good[:200]) * len(bad[:200]))
    assert right > 0.9
    assert all(r.host == urlsplit(u.url).netloc.lower() for r, u in
               zip(sorted(rows, key=lambda r: r.page_id), sorted(pages.collect(), key=lambda p: p.page_id)) if u.url)
    assert judge_urls(pages.limit(0)).count() == 0


def plain_scores(examples, texts):
    """Mean log ratio per character of both models, with counts in dictionaries."""
    counts = [Counter(), Counter()]
    for text, good in examples:
        for i in range(5, len(text)):
            for n in range(6):
                counts[good]["seen", text[i - n + 1:i + 1] if n else ""] += 1
                counts[good]["before", text[i - n:i]] += 1

    def chance(side, text, i):
        value = 1 / 64
        for n in range(1, 6):
            value = (side["seen", text[i - n + 1:i + 1]] + 2 * value) / (side["before", text[i - n + 1:i]] + 2)
        return value
    return [sum(log(chance(counts[1], t, i) / chance(counts[0], t, i)) for i in range(5, len(t))) / (len(t) - 5) for t in texts]


def test_verdicts_hold_with_very_many_n_grams(spark):
    """Made-up URLs whose words tell accepted from rejected ones, with or without a rule for their host."""
    rng = random.Random(7)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(20_000)]
    rows = []
    for i in range(24_000):
        good = i % 2
        path = "/".join(rng.choices(words[good::2], k=5))
        host = ("news.example.net/en/" if good else "x.example.com/de/") if i % 4 < 2 else f"site{i % 50}.test/"
        rows.append((i, f"http://{host}{path}"))
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {len({r.verdict for r in found.values() if r.rule and r.page_id % 2 == g}) for g in (0, 1)} == {1}
    good, bad = ([r for r in found.values() if r.rule is None and r.page_id % 2 == g] for g in (1, 0))
    assert sum(g.score > b.score for g, b in zip(good, bad)) >= 0.95 * len(good)
    assert sum(r.verdict == "allow" for r in good) >= 0.9 * len(good)
    assert sum(r.verdict == "block" for r in bad) >= 0.9 * len(bad)


def test_scores_equal_a_plain_model(spark):
    rows = [(i, f"http://{'a.example.net/en' if i % 2 else 'b.example.com/de'}/{'good' if i % 2 else 'bad'}/{i % 7}x") for i in range(60)]
    rows += [(100, "http://c.test/good/1x"), (101, "http://c.test/bad"), (102, "é://ü"), (103, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r.score for r in judge_urls(pages).collect()}
    texts = pages.select("page_id", model_text(F.col("url")).alias("t"), F.expr("pmod(xxhash64(url, 'cut'), 5) = 0").alias("cut")).collect()
    expected = plain_scores([(r.t, r.page_id % 2) for r in texts if r.page_id < 100 and not r.cut], [r.t for r in texts])
    assert found == pytest.approx({r.page_id: e for r, e in zip(texts, expected)}, abs=1e-9)


def test_everything_is_allowed_without_examples_of_both_kinds(spark):
    rows = [(i, f"http://{'a.example.net/en' if i % 2 else 'c.test'}/{i}") for i in range(200)]
    assert {r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()} == {"allow"}
