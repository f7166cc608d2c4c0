"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

from quarry.operators import stats, threads, words
from quarry.sources.tables import read_table, read_vocabulary


def test_distinct_words_within_two_percent(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.01", "corpus_lines").select("value")
    exact = words.word_count(lines).count()
    estimate = words.approx_distinct_words(lines).first().n_distinct_estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_top_words_within_bounds(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.01", "corpus_lines").select("value")
    counts = {r.word: r.n for r in words.word_count(lines).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.word: r.n_estimate for r in words.approx_top_words(lines).collect()}
    assert len(got) == 10
    for word, estimate in got.items():
        assert abs(estimate - counts[word]) <= 0.001 * total
        assert counts[word] >= tenth - 0.002 * total
    for word, n in counts.items():
        if n > tenth + 0.002 * total:
            assert word in got


def test_top_words_when_every_word_occurs_once(spark):
    lines = spark.range(200_000).selectExpr("concat('w', id) AS value")
    got = words.approx_top_words(lines).collect()
    assert len({r.word for r in got}) == 10
    assert all(r.n_estimate >= 1 for r in got)


def test_top_words_of_few_words(spark):
    lines = spark.createDataFrame([("fig plum fig",), ("plum fig",)], "value string")
    assert [tuple(r) for r in words.approx_top_words(lines).collect()] == [("fig", 3), ("plum", 2)]


def test_score_quantiles_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    vocab = read_vocabulary(spark, root)
    points = threads.post_vectors(read_table(spark, root, "postings"), vocab)
    ys = {}
    for r in points.collect():
        ys.setdefault(vocab.terms[r.x // 50000], []).append(r.y)
    got = stats.approx_score_quantiles(points, vocab, 50000).collect()
    assert {r.term for r in got} == set(ys)
    for r in got:
        values, n = ys[r.term], len(ys[r.term])
        for q, v in zip((0.25, 0.5, 0.75, 0.99), (r.q25, r.q50, r.q75, r.q99)):
            assert v in values
            assert sum(y < v for y in values) <= q * n + 0.01 * n
            assert sum(y > v for y in values) <= (1 - q) * n + 0.01 * n
