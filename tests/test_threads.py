"""Q&A operators on a small hand-made postings table with every kind of odd row."""

from __future__ import annotations

import pytest

from quarry.operators import stats, threads
from quarry.sources.dumps import parse_posting_lines
from quarry.sources.tables import Vocabulary

# Made-up posting lines: answered and unanswered questions, an orphan answer
# (parent 99), a parentless answer (8), another post type (13) and a repeat.
LINES = """1,1,3,,7,Java
2,2,,1,4,
2,3,,1,9
1,4,,,2,Scala
2,5,,4,-3,
1,6,,,5,Python
2,7,,99,8,
2,8,,,6,
1,9,,,1,Rust
2,10,,9,2,
1,11,,,0,
2,12,,11,1,
3,13,,1,50,
2,12,,11,1,""".splitlines()


@pytest.fixture(scope="module")
def postings(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    parsed = parse_posting_lines(lines)
    assert parsed.where("reason IS NOT NULL").count() == 0
    return parsed.drop("line", "reason").cache()


VOCAB = Vocabulary.of(["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
                       "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pairs(postings):
    got = rows(threads.join_question_answers(postings), "question_id", "answer_id")
    assert got == [(1, 2), (1, 3), (4, 5), (9, 10), (11, 12)]


def test_best_answer_scores_are_floored(postings):
    got = rows(threads.best_answer_score(postings), "question_id", "high_score")
    assert got == [(1, 9), (4, 0), (9, 2), (11, 1)]


def test_points_in_both_modes(postings):
    assert rows(threads.post_vectors(postings, VOCAB), "x", "y") == [(50000, 9), (500000, 0)]
    assert rows(threads.post_vectors(postings, VOCAB, score="score"), "x", "y") == [(50000, 7), (500000, 2)]


def test_unanswered_and_orphans(postings):
    assert rows(threads.unanswered_questions(postings), "question_id") == [(6,)]
    assert rows(threads.orphan_answers(postings), "answer_id", "parent_id") == [(7, 99)]


def test_threads_nest_sorted_answers(postings):
    got = {r.question_id: [tuple(a) for a in r.answers] for r in threads.group_threads(postings).collect()}
    assert got == {1: [(2, 4), (3, 9)], 4: [(5, -3)], 9: [(10, 2)], 11: [(12, 1)]}


def test_thread_stats_and_accepted_answer(postings):
    got = {r.question_id: (r.n_answers, r.max_answer_score, r.accepted_score, r.accepted_is_best)
           for r in threads.thread_answer_stats(postings).collect()}
    assert got == {1: (2, 9, 9, True), 4: (1, -3, None, None), 9: (1, 2, None, None),
                   11: (1, 1, None, None)}


def test_filters_and_dedupe(postings):
    assert postings.count() == 14
    assert threads.dedupe_postings(postings).count() == 13
    assert rows(threads.filter_questions(postings), "id") == [(1,), (4,), (6,), (9,), (11,)]
    assert rows(threads.filter_answers(postings), "id") == [(2,), (3,), (5,), (7,), (10,), (12,)]


def test_tag_encoding_is_exact(spark):
    # Made-up questions with tag variants.
    df = spark.createDataFrame(
        [(1, 1, "Java"), (1, 2, "java"), (1, 3, " Python"), (1, 4, None), (1, 5, ""), (1, 6, "C#")],
        "post_type int, id bigint, tag string")
    assert rows(threads.encode_tags(df, VOCAB), "question_id", "pos") == [(1, 1), (6, 4)]


def test_tag_summary_zeros_and_median(spark):
    # Made-up questions and answers.
    df = spark.createDataFrame(
        [(1, 1, None, 0, "Java"), (2, 2, 1, -2, None), (1, 3, None, 0, "Java"), (2, 4, 3, 5, None),
         (1, 5, None, 0, "Java")],
        "post_type int, id bigint, parent_id bigint, score bigint, tag string")
    got = {r.term: (r.n_questions, r.n_answered, r.median_high_score)
           for r in threads.tag_score_summary(df, VOCAB).collect()}
    assert got["Java"] == (3, 2, 2)
    assert got["Scala"] == (0, 0, None)


def test_column_aggregates(spark):
    empty = spark.createDataFrame([], "score bigint")
    assert stats.column_sum(empty, "score").first().total == 0
    assert stats.column_max(empty, "score").first().max_value is None
    vals = spark.createDataFrame([(-40,), (None,), (11,), (-6,)], "score bigint")
    assert stats.column_sum(vals, "score").first().total == -35
    assert stats.column_max(vals, "score").first().max_value == 11
    big = spark.createDataFrame([(2**40,), (2**40,)], "score bigint")
    assert stats.column_sum(big, "score").first().total == 2**41


def test_hot_questions_are_split(spark, tiny):
    from quarry.sources.tables import read_table
    postings = read_table(spark, tiny, "postings")
    plain = [sorted(map(tuple, f(postings).collect())) for f in (threads.join_question_answers, threads.orphan_answers)]
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        for f, rows_before in zip((threads.join_question_answers, threads.orphan_answers), plain):
            df = f(postings)
            assert sorted(map(tuple, df.collect())) == rows_before
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_missing_parent_makes_orphans(spark):
    df = spark.createDataFrame(
        [(2, 1, 50, 1, None), (2, 2, 50, 2, None), (2, 3, 50, 3, None), (1, 4, None, 0, "Java"),
         (2, 5, 4, 1, None)], "post_type int, id bigint, parent_id bigint, score bigint, tag string")
    got = rows(threads.orphan_answers(df), "answer_id")
    assert got == [(1,), (2,), (3,)]


def test_repeats_and_tag_variants(spark, postings):
    assert rows(threads.repeated_posting_ids(postings), "id", "copies") == [(12, 2)]
    # Made-up questions tagged with variants of vocabulary terms.
    df = spark.createDataFrame(
        [(1, 1, "Java"), (1, 2, "java"), (1, 3, " Java "), (1, 4, "JAVA"), (1, 5, "Scala"), (1, 6, "Rust")],
        "post_type int, id bigint, tag string")
    got = {r.term: (r.n_exact, r.n_variant) for r in threads.tag_variants(df, VOCAB).collect()}
    assert got["Java"] == (1, 3) and got["Scala"] == (1, 0) and got["PHP"] == (0, 0)


def test_hot_question_spans_chunks(spark):
    schema = "post_type int, id bigint, accepted_id bigint, parent_id bigint, score bigint, tag string"
    rows = [(1, q, None, None, 0, "Java") for q in (1, 2, 3)]
    rows += [(2, 100 + i, None, 2 if i % 10 else 1, i % 7, None) for i in range(200)] + [(2, 101, None, 2, 1, None)]
    posts = spark.createDataFrame(rows, schema).repartition(5)
    joined: dict[int, list] = {}
    chunks = threads.thread_chunks(posts, 25).orderBy("question_id", "chunk").collect()
    for r in chunks:
        assert 0 < len(r.answers) <= 25
        joined.setdefault(r.question_id, []).extend(r.answers)
    assert sum(r.question_id == 2 for r in chunks) >= 8
    assert joined == {r.question_id: r.answers for r in threads.group_threads(posts).collect()}
