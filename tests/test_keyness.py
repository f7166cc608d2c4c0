"""Words, phrases and articles that stand out, against plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from quarry.operators import keyness, mentions
from quarry.plans import jobs
from quarry.sources.tables import Vocabulary

UTC = dt.timezone.utc
LINES = "file_name string, line_no int, landed_at timestamp, value string"


def ratio(a: int, total: int, b: int, other: int) -> float:
    cells = ((a, a + b, total), (b, a + b, other), (total - a, total + other - a - b, total),
             (other - b, total + other - a - b, other))
    return 2 * sum(o * math.log(o * (total + other) / (row * column)) for o, row, column in cells if o)


def test_keywords_of_terms(spark):
    texts = ["Java beans and coffee", "Java coffee the end", "Scala traits and coffee", "plain text", "", None,
             "Java Scala shared shared"]
    articles = spark.createDataFrame([("t", t) for t in texts], "title string, text string")
    got = {(r.term, r.word): (r.n_articles, r.score)
           for r in keyness.term_keywords(articles, Vocabulary.of(["Java", "Scala", "Perl"])).collect()}
    sets = [{w.lower() for w in (t or "").split()} - {"the"} for t in texts]
    want = {}
    for term in ("Java", "Scala"):
        inside = [term in (t or "").split() for t in texts]
        n = sum(inside)
        for word in set().union(*sets) - {term.lower()}:
            a = sum(word in s and i for s, i in zip(sets, inside))
            b = sum(word in s and not i for s, i in zip(sets, inside))
            if a * (len(texts) - n) > b * n:
                want[term, word] = (a, pytest.approx(ratio(a, n, b, len(texts) - n)))
    assert got == want


def test_trends_skip_weeks_without_words(spark):
    # Made-up files; the second delivery of a.txt and the week with only stop words do not count.
    day = lambda d: dt.datetime(2026, 1, d, 23, 59, tzinfo=UTC)
    rows = [("a.txt", 1, day(5), "old old new"), ("a.txt", 1, day(13), "old old new"), ("b.txt", 1, day(14), "the \u0001 "),
            ("c.txt", 1, day(25), "new New old rare"), ("d.txt", 1, day(26), "last")]
    got = [(r.week.day, r["rank"], r.word, r.n, r.previous_n) for r in
           keyness.word_trends(spark.createDataFrame(rows, LINES)).orderBy("week", "rank").collect()]
    assert got == [(19, 1, "rare", 1, 0), (19, 2, "new", 2, 1), (26, 1, "last", 1, 0)]


@pytest.mark.parametrize("chunk", [1, 3, 100])
def test_neighbours_across_lines(spark, chunk):
    landed = dt.datetime(2026, 1, 5, tzinfo=UTC)
    files = {"a": ["one two", "", "  ", "three", "The four one", "two"], "b": ["two"], "c": [""], "d": ["x x x"]}
    rows = [(name, i, landed, v) for name, lines in files.items() for i, v in enumerate(lines, 1)]
    rows += [("a", 1, landed + dt.timedelta(days=1), "delivered again")]
    want = Counter()
    for lines in files.values():
        words = " ".join(lines).lower().split()
        want.update(p for p in zip(words, words[1:]) if "the" not in p)
    pairs = keyness.neighbour_counts(spark.createDataFrame(rows, LINES).repartition(3), lines_per_chunk=chunk)
    assert {(r.first_word, r.second_word): r.n for r in pairs.collect()} == want


def test_a_line_stored_twice_has_one_place_in_its_file(spark):
    landed = dt.datetime(2026, 1, 5, tzinfo=UTC)
    rows = [("a", 1, landed, "one two"), ("a", 1, landed, "one two"), ("a", 2, landed, "three"), ("a", 3, landed, " ")]
    pairs = keyness.neighbour_counts(spark.createDataFrame(rows, LINES))
    assert {(r.first_word, r.second_word): r.n for r in pairs.collect()} == {("one", "two"): 2, ("two", "three"): 1}
    assert keyness.neighbour_counts(spark.createDataFrame([], LINES)).count() == 0


@pytest.mark.parametrize("common", [1, 8, 1000])
def test_phrases_of_common_and_rare_words(spark, common):
    words = "of a of b of a c d of a b c a d of e f g e f of a".split()
    counts = Counter(zip(words, words[1:]))
    first, second, total = Counter(words[:-1]), Counter(words[1:]), len(words) - 1
    want = {(u, v): (n, pytest.approx(ratio(n, first[u], second[v] - n, total - first[u])))
            for (u, v), n in counts.items() if n * total > first[u] * second[v]}
    pairs = spark.createDataFrame([(u, v, n) for (u, v), n in counts.items()], "first_word string, second_word string, n long")
    assert {(r.first_word, r.second_word): (r.n, r.score) for r in keyness.phrases(pairs, common).collect()} == want
    assert keyness.phrases(pairs.limit(0), common).count() == 0


def test_pairs_of_common_words_stay_in_place(spark):
    pairs = spark.createDataFrame([("of", "a", 3), ("a", "of", 2)], "first_word string, second_word string, n long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = keyness.phrases(pairs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    unshuffled = plan[plan.index("Union"):plan.index("SortMergeJoin")]
    assert "BroadcastHashJoin" in unshuffled and "hashpartitioning" not in unshuffled


def test_article_refresh_changes_nothing_the_second_time(spark, scratch):
    stored = spark.createDataFrame([("A", "Java"), ("A", "Java old"), ("B", "Scala"), ("", "Java"), ("", "Scala"), ("", None)],
                                   "title string, text string")
    wrap = lambda title, text: f"<page> <title>{title}</title><text>{text}</text>  </page>"
    dump = spark.createDataFrame([(wrap("A", "Scala"),), (wrap("", "Java"),), (wrap("", "Java"),), ("broken",)], "line string")
    vocab = Vocabulary.of(["Java", "Scala"])
    first, updated = jobs.refresh_articles_job(spark, stored, dump, vocab, f"{scratch}/one")
    assert sorted(map(tuple, first.collect())) == [("Java", 3, 2, 1, 2), ("Scala", 2, 3, 2, 1)]
    again, same = jobs.refresh_articles_job(spark, updated, dump, vocab, f"{scratch}/two")
    assert all(r.n_before == r.n_after for r in again.collect())
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, updated.collect()))


def test_titles_in_chunks_join_to_the_nested_index(spark):
    articles = spark.createDataFrame([(f"t{i % 40:02}", "Java" + " Scala" * (i % 2)) for i in range(100)], "title string, text string")
    vocab = Vocabulary.of(["Java", "Scala", "Perl"])
    joined: dict[str, list] = {}
    for r in mentions.title_chunks(articles, vocab, 7).orderBy("term", "chunk").collect():
        assert 0 < len(r.titles) <= 7
        joined.setdefault(r.term, []).extend(r.titles)
    assert joined == {r.term: r.titles for r in mentions.index_titles_nested(articles, vocab).collect()}
