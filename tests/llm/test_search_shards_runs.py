"""Lexical search, sharding and periodic runs against brute force on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import lexical_search, periodic_runs, sharding

LOWER = {i: i + 32 for i in range(65, 91)}
WORDS = "alpha Beta gamma delta the of and Ärger naïve x7 end. (note) 12 Two".split()
CLASHING = "doc_id long, text string, score double, shard string, runs int, query int"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    made = [None, "", " \n", "...", "one", "x" * 300_000, "the " * 9, "of and " * 30_000]
    made += [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(60)]
    return dict(enumerate(made + [made[9]] * 40))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "clash", 1, 2) for i, t in texts.items()], CLASHING).repartition(5)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], CLASHING)


def best_documents(texts, query, limit):
    """Score every text as the search defines it."""
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    held = {i: found for i, text in texts.items() if (found := terms(text))}
    total = sum(sum(c.values()) for c in held.values())
    score = Counter()
    for term, repeats in terms(query).items():
        holders = [i for i, found in held.items() if term in found]
        weight = repeats * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * len(holders) + 1)))
        for i in holders:
            m = 75 + 25 * sum(held[i].values()) * len(held) // total
            score[i] += weight * (10 ** 9 * held[i][term] // (1000 * held[i][term] + 12 * m))
    return sorted(((-s, i) for i, s in score.items() if s > 0))[:limit]


@pytest.mark.parametrize("block_queries", [512, 2])
def test_search_ranks_like_scoring_every_document(spark, docs, texts, monkeypatch, block_queries):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block_queries)
    queries = {"a": "Alpha beta, NAÏVE the the", "b": texts[9], "c": "nowhere", "d": None, "e": "", "f": "x7 x7 note"}
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries.items()], "item_id string, text string, rank int")
    found = lexical_search.search(docs, asked, limit=7).collect()
    assert sorted(map(tuple, found)) == [
        (q, rank, i, -score) for q, text in queries.items()
        for rank, (score, i) in enumerate(best_documents(texts, text, 7), 1)]


def test_search_without_documents_or_queries(spark, docs, no_docs):
    asked = spark.createDataFrame([("a", "alpha")], "item_id string, text string")
    assert lexical_search.search(no_docs, asked).count() == 0
    empty = lexical_search.search(docs, asked.where("false"))
    assert (empty.count(), empty.columns) == (0, ["item_id", "rank", "doc_id", "score"])


def test_shards_number_their_rows_without_gaps(docs, texts):
    rows = sharding.assign_shards(docs, shards=3).collect()
    raw = {i: (text or "").encode() for i, text in texts.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(b) + 1, zlib.crc32(b)) for i, b in raw.items()}
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_shards_balance_all_dimensions_and_divide_only_groups_beyond_a_shard(spark):
    pick = random.Random(3)
    made = ["copy of one text " * 5] * 3000 + [f"copy {i % 40}" * 9 for i in range(1000)]
    made += [" ".join(pick.choices(WORDS, k=pick.randint(1, 80))) for _ in range(5000)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    placed = sharding.assign_shards(docs, shards=8).cache()
    totals = placed.groupBy("shard").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect()
    assert len(totals) == 8
    for dimension, slack in ((1, 1.02), (2, 1.1), (3, 1.1)):
        sizes = [t[dimension] for t in totals]
        assert max(sizes) <= slack * sum(sizes) / len(sizes)
    divided = docs.join(placed, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1")
    assert [r["text"] for r in divided.collect()] == [made[0]]


def test_shards_of_empty_table_and_rows_without_id(spark, no_docs):
    assert sharding.assign_shards(no_docs).count() == 0
    repeated = spark.createDataFrame([(None, None), (None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sharding.assign_shards(repeated, shards=2).count() == 4


def all_runs(words):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_texts():
    """Made-up texts of few words, with loops of short and long periods, some within each other."""
    pick = random.Random(5)
    yield from [None, "", "a a a a a", "a a a a a a", "a b " * 4, "A a " * 3]
    for _ in range(150):
        words = pick.choices("ab", k=pick.randint(0, 40))
        for _ in range(pick.randint(0, 3)):
            period = pick.choices("abcdefgh"[:pick.randint(1, 8)], k=pick.choice([1, 2, 3, 7, 65, 90, 130, 300]))
            words += (period * 9)[:pick.randint(0, 7 * len(period))] + pick.choices("abcxyz", k=pick.randint(0, 9))
        yield " ".join(words)


def test_runs_equal_trying_every_period(spark):
    texts = dict(enumerate(looping_texts()))
    docs = spark.createDataFrame([(i, t, 0.5, "clash", 1, 2) for i, t in texts.items()], CLASHING)
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    for i, text in texts.items():
        words = (text or "").split()
        runs = all_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert sorted(map(tuple, found[i]["runs"])) == runs
        assert found[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in gone)


def test_splitting_takes_little_time_when_words_become_rare_one_by_one(docs):
    """Each split here makes only the next word rare, at the end of a long text."""
    words = [w for i in range(60_000) for w in (i, i + 1, i, i + 1)]
    assert list(periodic_runs._split_fully(words)) == []


def test_runs_of_empty_table_and_very_long_texts(docs, no_docs):
    assert periodic_runs.run_summary(no_docs).count() == 0
    found = {r["doc_id"]: r for r in periodic_runs.run_summary(docs).collect()}
    assert tuple(found[7])[1:6] == (1, 0, 60_000, 2, 30_000_000)
    assert tuple(found[5])[1:6] == (0, None, None, None, None)
