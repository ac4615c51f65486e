"""The corpus pipeline keeps clean documents and removes what each stage is for."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch):
    pick = random.Random(1)
    sentence = lambda n: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))
    clean = {i: sentence(60) for i in range(6)}
    passage = sentence(30)
    texts = clean | {10: "too short", 11: clean[0].replace(clean[0].split()[30], "edited"),
                     12: f"{sentence(40)} {passage}", 13: "again and again " * 30}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, scratch).collect()} == set(clean)
