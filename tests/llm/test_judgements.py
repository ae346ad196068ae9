"""Near duplicates, benchmark leaks, quality, toxicity and text scores."""

import os

import numpy as np
from pyspark.sql import functions as F

from flowsentry.llm import decontamination, near_duplicates, quality, toxicity


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(passages):
    rows = {r.doc_id: shingles(r.text) for r in passages.collect()}
    links = {k: {frozenset(t) for t in rows.values() if t != s and len(s & t) >= 0.8 * len(s | t)} if s else set()
             for k, s in rows.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(passages).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in links.items()}
    assert any(links.values())
    for a, s in rows.items():
        for b, t in rows.items():
            if a < b and s and len(s & t) >= 0.8 * len(s | t):
                assert got[a].class_id == got[b].class_id <= a


def test_near_duplicates_odd(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_classes(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.n_links == 0 and r.class_id == r.doc_id for r in rows)
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_large_groups_of_short_texts_are_cut(spark, passages, monkeypatch):
    group = spark.range(20_000).select(F.lit(50).alias("size"))
    pieces = group.agg(near_duplicates.piece_count(F.col("size"))).first()[0]
    assert 20_000 / pieces <= near_duplicates.GROUP_SETS
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(passages).collect()}
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 2)
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(passages).collect()} == whole


def test_near_copies_on_a_widespread_passage(spark, monkeypatch):
    """Pairs at a similarity of 0.8 or a little more that share most shingles with all other texts."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 40)
    shared = " ".join(f"shared{i}" for i in range(64))
    # texts made up for the test: the passage, four shingles of the pair's own, eight of each text's own
    rows = [(2 * i + j, f"{shared} " + " ".join(f"pair{i}x{k}" for k in range(4)) + " "
             + " ".join(f"own{i}x{j}x{k}" for k in range(8))) for i in range(1000) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert [r.doc_id for r in found if r.n_links != 1] == []


def test_leaks(spark, passages, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in passages.collect()}
    items = [(i, " ".join(texts[i].upper().split()[3:40])) for i in (20, 33, 60)] + [(90, "not in there at all today"),
                                                                                     (91, None), (92, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, t in texts.items() for i, s in items.collect()
            if shingles(s) and len(shingles(s) & shingles(t)) >= 0.8 * len(shingles(s))}
    got = decontamination.find_leaks(passages, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 3
    assert decontamination.find_leaks(odd_docs, items).count() == 0
    assert decontamination.find_leaks(no_docs, items.limit(0)).count() == 0


def test_quality(spark, odd_docs, no_docs):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(14)) + "." for i in range(8))
    menu = "\n".join("Home | News | About | Shop | Help | Login" for _ in range(20))
    docs = spark.createDataFrame([(1, prose), (2, prose + "\n" + menu), (3, "a b c a b c d")], "doc_id long, text string")
    one, two, three = quality.judge(docs).orderBy("doc_id").collect()
    assert one.kept and not two.kept and not three.kept
    assert (three.n_words, three.word_chars, three.n_repeat_words, three.base_failed) == (7, 7, 6, True)
    assert (two.n_dup_lines, two.n_symbols) == (19, 100)
    assert quality.judge(odd_docs).count() == odd_docs.count() and quality.judge(no_docs).count() == 0
    cleaned = quality.clean_lines(docs).filter("doc_id = 2").first().clean_text
    assert cleaned == prose


def test_toxicity_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    ranks = rows.score.rank()
    bad = rows.toxic == 1
    area = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area > 0.88 and (rows.predicted[~bad] == 0).mean() > 0.95
    model = toxicity.fit(["you utter fool"] * 20 + ["a fine day"] * 20, np.repeat([1, 0], 20), np.ones(40), passes=30)
    scored = {r.text: r.s for r in toxicity.score_texts(
        spark.createDataFrame([("foolz",), ("day",), ("",)], "text string"), model, into="s").collect()}
    assert scored["foolz"] > 0.5 > scored["day"]
    assert toxicity.score_texts(odd_docs, model).filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert toxicity.learn(no_docs, no_docs.withColumn("toxic", F.lit(1))).bias == 0
