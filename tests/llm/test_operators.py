"""The training-data operators against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import (contamination, license_templates, line_quality, ngram_join, repeats, source_mix, stored,
                        toxicity, training_order, trie_model, virtual_slots)
from quarry.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, source string, lang string, n_words long, score double"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, a shared passage, runs, an empty and a null text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    out: dict[int, str | None] = {i: prose(rng.randint(3, 300)) for i in range(20)}
    passage = prose(70)
    out |= {20: out[3], 21: f"{prose(40)} {passage}", 22: f"{passage} {prose(9)}", 23: "", 24: None, 25: "one two"}
    out |= {26: "run " * 130, 27: "run " * 90 + "end", 28: "ONE two", 29: " \t\n "}
    for i in range(30, 36):
        edited = (out[7] or prose(200)).split()
        for _ in range(i - 29):
            edited[rng.randrange(len(edited))] = "changed"
        out[i] = " ".join(edited)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 0 else f"s{i % 3}", None, -1, None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats(docs, texts):
    first: dict[tuple, int] = {}
    split = {i: (t or "").split() for i, t in sorted(texts.items())}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for r in repeats.remove_repeats(docs).collect():
        w, gone = split[r.doc_id], set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < r.doc_id:
                gone |= set(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.n_words, r.n_removed) == (len(w), len(gone)), r.doc_id
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_jaccard_groups(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    # Blocks of two texts take the path of very large regions.
    for size in (2048, 4):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in ngram_join.similar_groups(docs, region_texts=size).collect()}
        assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_copies_shuffle_few_texts_that_they_do_not_compare(docs, monkeypatch):
    plans = {}

    def planned(df, name, settings=None):
        with stored.session_settings(df.sparkSession, (settings or {}) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored.written(df, name, settings)

    monkeypatch.setattr(ngram_join, "written", planned)
    once = Counter(map(tuple, ngram_join.similar_groups(docs).collect()))
    assert all("might_contain" in plans[name] for name in ("home_links", "boundary_texts"))
    monkeypatch.undo()
    # Every document stored twice: the same groups, each row twice.
    twice = Counter(map(tuple, ngram_join.similar_groups(docs.union(docs)).collect()))
    assert twice == once + once


def test_pivot_regions_lose_no_link():
    rng = np.random.default_rng(3)
    base = [rng.choice(10 ** 6, 60, replace=False) for _ in range(60)]
    sets = [np.unique(np.append(b[:rng.integers(40, 60)], rng.integers(0, 99, 3))).astype(np.uint64)
            for b in base for _ in range(8)]
    leader = ngram_join.link_leaders(sets)
    plain = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                plain[plain == max(plain[i], plain[j])] = min(plain[i], plain[j])
    assert (leader == plain).all()


def test_elias_fano_finds_members_only():
    rng = np.random.default_rng(1)
    for n, limit in ((0, 5), (1, 1), (5, 5), (900, 4000), (900, 10 ** 12)):
        values = np.unique(rng.integers(0, limit, n)) if n != limit else np.arange(n)
        queries = np.append(rng.integers(0, limit, 500), values)
        place = {int(v): i for i, v in enumerate(values)}
        assert EliasFano.encode(values, limit).opened().find(queries).tolist() == [place.get(int(q), -1) for q in queries]


def plain_log_p(before, context, word, grams, words, n_tokens):
    """log10 p of ``word``, from (context, before) -> word counts and word counts."""
    d = trie_model.DISCOUNT
    alone = (words[word] - d if words[word] else d * len(words)) / n_tokens
    if context is None:
        return math.log10(alone)
    short, long = Counter(), Counter()
    for (c, b, w), n in grams.items():
        if c == context:
            short[w] += n
            if b == before:
                long[w] += n
    left = lambda counts: d * len(counts) / sum(counts.values()) if counts else 1
    shorter = (short[word] - d) / sum(short.values()) if short[word] else left(short) * alone
    return math.log10((long[word] - d) / sum(long.values()) + left(long) * shorter if long[word] else left(long) * shorter)


@pytest.mark.parametrize("chunk, bucket, frequent", [(2_000_000, 1_000_000, 1e-6), (300, 700, 3e-3)])
def test_trie_scores(docs, texts, chunk, bucket, frequent):
    from pyspark.sql import functions as F
    training = F.col("doc_id") % 4 != 1
    again = docs.where("doc_id in (4, 5)").withColumn("doc_id", F.lit(4).cast("long"))  # repeated ids and rows
    rows = docs.unionByName(again).unionByName(again)
    learnt = rows.where(training).select(F.col("text").cast("binary").alias("text"))
    model, counts = trie_model.train(learnt, frequent)
    split = lambda t: [*(t or "").lower().split(), None]
    words, grams = Counter(), Counter()
    for r in learnt.collect():
        ws = split(bytes(r.text).decode() if r.text else "")
        words.update(ws)
        grams.update((ws[i - 1], ws[i - 2] if i > 1 else "", ws[i]) for i in range(1, len(ws)))
    n, v = sum(words.values()), len(words)
    want = Counter()
    for i, t in [*texts.items(), *[(4, texts[i]) for i in (4, 5, 4, 5)]]:
        ws = split(t)
        base = sum(math.log10((words[w] + 1) / (n + v + 1)) for w in ws)
        if i < 12 or i > 19:
            score = sum(plain_log_p(ws[k - 2] if k > 1 else "", ws[k - 1] if k else None, w, grams, words, n)
                        for k, w in enumerate(ws))
            want[i, len(ws), sum(w in words for w in ws), round(base, 3), round(score / len(ws), 2)] += 1
    got = Counter()
    for r in trie_model.score_texts(rows, training, model, counts, bucket_size=bucket, chunk_size=chunk).collect():
        if r.doc_id < 12 or r.doc_id > 19:
            got[r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3), round(r.score / r.n_tokens, 2)] += 1
    close = lambda a, b: a[:3] == b[:3] and abs(a[3] - b[3]) < 0.01 and abs(a[4] - b[4]) < 0.011
    assert sum(got.values()) == sum(want.values())
    for a, b in zip(sorted(got.elements()), sorted(want.elements())):
        assert close(a, b)


def test_common_contexts_are_divided(docs):
    """This spreads them over the cluster; no score changes."""
    from pyspark.sql import functions as F
    model, counts = trie_model.train(docs.select(F.col("text").cast("binary").alias("text")))
    whole, divided = ({r.doc_id: r for r in trie_model.score_texts(docs, F.lit(True), model, counts, size).collect()}
                      for size in (10 ** 6, 3))
    for i, r in whole.items():
        assert divided[i].n_known == r.n_known and divided[i].base_score == pytest.approx(r.base_score)
        assert divided[i].score <= 0 and divided[i].score == pytest.approx(r.score, rel=1e-5)


def test_leaks_of_edited_copies(spark, docs, texts):
    item = texts[5].split()[:30]
    edited = [w if k % 9 else "other" for k, w in enumerate(item)]
    more = spark.createDataFrame([(100, " ".join(["before"] * 8 + edited).upper(), None, None, 0, None)], SCHEMA)
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "x"), (4, "quite another text here")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(docs.union(more), tests, block_items=2).collect()}
    assert set(got) == {(5, 1), (100, 1)}
    assert got[5, 1].score == 1 and (got[5, 1].first_word, got[5, 1].end_word) == (0, 30)
    assert 0.5 < got[100, 1].score < 1


def test_toxicity_names_sentences(spark):
    # Made-up texts; "zorgle" stands for an insult.
    rng = random.Random(2)
    rows = []
    for i in range(200):
        parts = [" ".join(rng.choices("a calm day by the sea with friends".split(), k=6)) for _ in range(5)]
        if i % 4 == 0:
            parts[3] += " zorgle"
        rows.append((i, ". ".join(parts)))
    docs = spark.createDataFrame([*rows, (900, ""), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(100)), (100, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(200))
    assert [s.sentence for s in got[120].offending] == [3] and "zorgle" in got[120].offending[0].text
    assert got[900].score == got[901].score == 0


def test_toxicity_from_few_labels():
    # Made-up texts; "zorgle" stands for an insult.
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a calm day by the sea with friends".split(), k=6)) + " zorgle" * (i % 5 == 0)
             for i in range(40)]
    words = [toxicity.sentence_words(t.encode()) for t in texts]
    model = toxicity.fit_sentences(words[:20], [int(i % 5 == 0) for i in range(20)])
    weight = dict(zip(model.words.tolist(), model.weights))
    assert weight[toxicity.sentence_words(b"zorgle")[0].item()] > 3


def test_mix_reaches_targets(docs, texts):
    rows = source_mix.mix_sources(source_mix.sized_documents(docs)).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r.taken <= 2 * r["size"] for r in rows)
    by = {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for v in by.values():
        assert abs(sum(r.taken for r in v) - v[0].target) <= max(r["size"] for r in v)


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "licensed under the Apache License, Version 2.0", "the mit licence", None,
             "Licensed under the terms of the GNU General Public License, version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.base_labels, r.labels, r.first_word) for r in license_templates.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [("mit", "mit", 1), ("apache-2", "apache-2", 3), ("", "", None), ("", "", None), ("", "gpl-3", None)]
    a = license_templates.TokenAutomaton.compile("x", "given to {2} by [the] owner")
    run = lambda t: a.accepts_at(t.encode().split(), 0)
    assert (run("given to a b by the owner"), run("given to by owner z"), run("given to a b c by owner")) == (7, 4, None)


def test_every_notice_of_a_text(spark):
    gnu = ("redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
           "Free Software Foundation, either version 3 of the License. ")
    share = "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    rows = [(1, gnu + "More words. " + gnu), (2, share), (3, share.replace("-ShareAlike", "")),
            (4, share.replace("ShareAlike", "NonCommercial")), (5, "Licensed under CC BY 4.0")]
    got = {r.doc_id: r for r in license_templates.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: "gpl-3", 2: "cc-by-sa", 3: "cc-by", 4: "cc-by-nc", 5: "cc-by"}
    assert [len(got[i].notices) for i in range(1, 6)] == [2, 1, 1, 1, 1]


def test_line_quality(docs, texts):
    for r in line_quality.clean_lines(docs).collect():
        w = (texts[r.doc_id] or "").split()
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_slot_map_moves_only_into_new_shards(spark, docs, scratch):
    sizes = [random.Random(i).randint(1, 99) for i in range(600)]
    old = virtual_slots.SlotMap.balanced(sizes, 5)
    new = old.rebalanced(sizes, 6)
    assert {b for a, b in zip(old.shards, new.shards) if a != b} == {5}
    old.save(spark, f"{scratch}/map")
    new.save(spark, f"{scratch}/map")
    assert virtual_slots.SlotMap.load(spark, f"{scratch}/map") == new
    assert virtual_slots.SlotMap.load(spark, f"{scratch}/map", 1) == old


def test_token_shards_round_trip(docs, texts, scratch):
    ranks = training_order.read_ranks()
    ordered = training_order.in_training_order(docs, ranks, length=16, shard_sequences=50)
    files = training_order.write_shards(ordered, f"file://{scratch}/shards")
    rows = ordered.orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows))) == sorted(r.slot for r in files.collect())
    read = [s.tobytes() for s in training_order.read_sequences(f"file://{scratch}/shards", 45, 20, 16, 50)]
    assert read == [bytes(r.tokens) for r in rows[45:65]]
    bpe = training_order.Encoder(ranks)
    for text in ("a \n b", " a  b ", "it's\t\tHere 's", "é ß\n\n x"):
        assert bpe.decode(bpe.encode(text)) == text
        assert np.frombuffer(bpe.encode(text), bpe.dtype).tolist() == bpe.bpe.encode_ordinary(text)
    for size in (1, 2, 5, 1000, 1025):
        assert sorted(training_order.permute(np.arange(size), size, 9)) == list(range(size))


def test_workers_keep_no_encoder(docs):
    """Spark keeps idle Python workers, and with them whatever a task leaves in its process."""
    def encoders(batches):
        import gc
        for b in batches:
            yield b.assign(n=sum(type(o).__name__ == "Encoder" for o in gc.get_objects()))[["n"]]

    for _ in range(3):
        assert training_order.token_sequences(docs.repartition(8), training_order.read_ranks(), 16).count()
    rows = docs.repartition(8).select("doc_id").mapInPandas(encoders, "n long").collect()
    assert rows and not any(r.n for r in rows)


def test_near_copies_send_workers_few_texts_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for b in batches:
            ids = b["doc_id"]
            yield b.assign(n_shingles=b["text"].str.len().sum(), digest=[str(i).encode() for i in ids],
                           regions=[[i] for i in ids])[["doc_id", "n_shingles", "digest", "regions"]]

    monkeypatch.setattr(ngram_join, "_described", lambda rows, n, linked: rows.mapInPandas(
        sizes, "doc_id long, n_shingles long, digest binary, regions array<long>"))
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    long_texts = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 600) AS text")
    assert 0 < ngram_join.similar_groups(long_texts).agg({"n_shingles": "max"}).first()[0] < 3 << 20
    assert spark.conf.get(limit) == before


def test_a_task_needs_one_worker_for_slots(docs, capsys):
    ordered = training_order.in_training_order(docs, training_order.read_ranks(), 42, 16, 8)
    ordered.where("shard % 3 = 1").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_training_order_leaves_shard_files(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    stride, stored = 2 * training_order.SEQUENCE_TOKENS, spark.read.parquet(f"{scratch}/documents.parquet")
    for source, rows in ((stored, training_order.ordered_tokens(spark, scratch).collect()),
                         (docs, corpus_pipeline.order_tokens(spark, docs, scratch).collect())):
        want = Counter((r.slot, bytes(r.tokens)) for r in
                       training_order.in_training_order(source, training_order.read_ranks()).collect())
        read = Counter()
        for r in rows:
            with open(r.file.removeprefix("file:"), "rb") as f:
                f.seek(r.offset)
                read[r.slot, f.read(stride)] += 1
        assert read == want


def test_pipeline_keeps_one_row_of_repeated_ids_and_null_ids(spark, scratch):
    rng = random.Random(9)
    prose = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(60))
    # Made-up rows: an id delivered four times, one id with two texts, and equal and other texts without an id.
    shared, lone, other = prose(), prose(), prose()
    rows = [(1, shared)] * 4 + [(2, prose()), (2, prose()), (None, lone), (None, lone), (None, other), (3, shared), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], "doc_id long, text string, source string, lang string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == {1: 1, 2: 1, None: 2, 4: 1, 5: 1}
    kept.write.parquet(f"{scratch}/kept")
    mixed = Counter(r.text for r in corpus_pipeline.mix(spark, spark.read.parquet(f"{scratch}/kept"), scratch).collect())
    assert mixed[lone] >= 1 and mixed[other] >= 1 and max(mixed.values()) <= 2


def test_empty_tables(spark, empty):
    from pyspark.sql import functions as F
    model, counts = trie_model.train(empty.select(F.col("text").cast("binary").alias("text")))
    assert trie_model.score_texts(empty, F.lit(True), model, counts).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (repeats.remove_repeats(empty), ngram_join.similar_groups(empty), line_quality.clean_lines(empty),
                   license_templates.scan_licenses(empty), source_mix.mix_sources(source_mix.sized_documents(empty)),
                   toxicity.score_documents(empty, toxicity.train(empty, labels)),
                   training_order.in_training_order(empty, training_order.read_ranks()),
                   training_order.in_shard_files(empty, training_order.read_ranks())):
        assert result.count() == 0
