"""Splitting, normalising, stop words, word counts and mention tests on hand-made rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import (
    EXTENDED_SEPARATORS,
    EXTENDED_STOP_WORDS,
    register_has_token,
    separator_class,
    split_pieces,
)
from quarry.operators import mentions, words
from quarry.sources.tables import Vocabulary


def pieces_of(spark, lines, separators=" "):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    return [r.p for r in df.select(split_pieces(F.col("value"), separators).alias("p")).collect()]


def python_pieces(line, separators=" "):
    """Brute-force statement of the piece rule."""
    if line == "":
        return [""]
    stripped = line.rstrip(separators)
    if stripped == "":
        return []
    out, cur = [], ""
    for ch in stripped:
        if ch in separators:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_piece_rule_on_edges(spark):
    assert pieces_of(spark, [" a  b  ", "", "  ", "a", "a b"]) == [
        ["", "a", "", "b"], [""], [], ["a"], ["a", "b"]]


def test_null_line_has_no_pieces(spark):
    assert pieces_of(spark, [None]) == [None]


def test_separators_are_literal_characters(spark):
    assert separator_class("a.") == "[\\x{2e}\\x{61}]"
    assert pieces_of(spark, ["x.y#z!?", "..", "a+b"], "#.!?+") == [["x", "y", "z"], [], ["a", "b"]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab#.\t\u0001", max_size=12), min_size=1, max_size=8))
def test_piece_rule_matches_brute_force(spark, lines):
    assert pieces_of(spark, lines, " #.") == [python_pieces(line, " #.") for line in lines]


def test_normalisation(spark):
    # Made-up text with control characters and non-ASCII capitals.
    df = spark.createDataFrame(
        [("\u0001The\u000b THE, İlmar ΣΑΡΟΣ. ǅemo straẞo café café the,",)], "value string")
    got = [r.word for r in words.normalize_tokens(df, keys=()).collect()]
    assert got == ["the", "the,", "i̇lmar", "σαρος.", "ǆemo", "straßo", "café", "café", "the,"]


def test_stop_words_and_counts(spark):
    # Made-up lines for the test: a ferry timetable with stuck punctuation.
    lines = spark.createDataFrame([("Ferry!north,ferry of THE north",), ("in? harbour.Harbour",), ("",)],
                                  "value string")
    counts = {r.word: r.n for r in words.word_count(
        lines, separators=" !?,.", stop_words=("of", "the", "in")).collect()}
    assert counts == {"ferry": 2, "north": 2, "harbour": 2}
    default = {r.word: r.n for r in words.word_count(lines).collect()}
    assert default == {"ferry!north,ferry": 1, "of": 1, "north": 1, "in?": 1, "harbour.harbour": 1}


def test_stop_word_variants_are_dropped(spark):
    df = spark.createDataFrame([("The THE the\u0001 the, thee",)], "value string")
    got = [r.word for r in words.filter_stop_words(df, keys=()).collect()]
    assert got == ["the,", "thee"]


def test_top_words_ties_go_to_smaller_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    assert [tuple(r) for r in words.top_words(counts, 3).collect()] == [
        ("c", 5, 1), ("a", 2, 2), ("b", 2, 3)]


def test_mentions_are_whole_case_sensitive_tokens(spark):
    # Made-up article texts around the term.
    arts = spark.createDataFrame(
        [("1", "Java Java"), ("2", "Java,"), ("3", "java"), ("4", "JavaScript"), ("5", None),
         ("6", "a\tJava"), ("7", "x C++ y"), ("8", "")], "title string, text string")
    assert mentions.term_article_count(arts, "Java").first().n_articles == 1
    assert [r.title for r in mentions.filter_mentions(arts, "C++").collect()] == ["7"]
    assert mentions.term_article_count(arts, "C+").first().n_articles == 0


def test_sql_function_agrees_with_split(spark):
    register_has_token(spark, "has_token")
    cases = [("a Java b", "Java"), ("Java", "Java"), ("xJava", "Java"), (" Java ", "Java"),
             ("Java,", "Java"), (None, "Java"), ("", "Java"), ("a  b", ""), ("a b", "a b")]
    df = spark.createDataFrame(cases, "text string, term string")
    got = [r.h for r in df.selectExpr("has_token(text, term) AS h").collect()]
    want = [text is not None and term in text.split(" ") for text, term in cases]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab ", max_size=8), st.text(alphabet="ab ", max_size=3)),
                min_size=1, max_size=10))
def test_sql_function_property(spark, cases):
    register_has_token(spark, "has_token")
    df = spark.createDataFrame(cases, "text string, term string")
    got = [r.h for r in df.selectExpr("has_token(text, term) AS h").collect()]
    assert got == [term in text.split(" ") for text, term in cases]


def test_rankings_on_small_articles(spark):
    arts = spark.createDataFrame(
        [("p", "Perl Ruby Perl"), ("q", "CSS, PHP"), ("r", "PHP Ruby CSS"), ("s", None), ("t", "Ruby")],
        "title string, text string")
    vocab = Vocabulary.of(["MATLAB", "CSS", "Ruby", "Perl", "PHP"])
    ranked = [(r.term, r.n_articles) for r in mentions.rank_terms(spark, arts, vocab).collect()]
    # "CSS," is another token than "CSS".
    assert ranked == [("Ruby", 3), ("PHP", 2), ("Perl", 1), ("CSS", 1), ("MATLAB", 0)]
    fused = [(r.term, r.n_articles) for r in mentions.rank_terms_fused(arts, vocab).collect()]
    assert fused == [("Ruby", 3), ("PHP", 2), ("CSS", 1), ("Perl", 1)]  # ties by term


def test_bag_and_set_index_differ_on_repeats(spark):
    arts = spark.createDataFrame([("t", "Scala"), ("t", "Scala"), ("t", "Scala Java"), ("u", None)],
                                 "title string, text string")
    vocab = Vocabulary.of(["Scala", "Java"])
    assert mentions.inverted_index(arts, vocab).count() == 4
    assert mentions.inverted_index_set(spark, arts, vocab).count() == 3
    nested = {r.term: r.titles for r in mentions.index_titles_nested(arts, vocab).collect()}
    assert nested == {"Scala": ["t", "t", "t"], "Java": ["t"]}


def test_cooccurrence_and_token_frequency(spark):
    arts = spark.createDataFrame([("a", "Scala Java Scala"), ("b", "Java Perl Scala"), ("c", "Perl")],
                                 "title string, text string")
    vocab = Vocabulary.of(["Scala", "Java", "Perl", "Ruby"])
    pairs = {(r.term_a, r.term_b): r.n_articles for r in mentions.term_cooccurrence(arts, vocab).collect()}
    assert pairs == {("Scala", "Java"): 2, ("Scala", "Perl"): 1, ("Java", "Perl"): 1}
    freq = {r.term: (r.n_tokens, r.n_articles) for r in mentions.term_token_frequency(spark, arts, vocab).collect()}
    assert freq == {"Scala": (3, 2), "Java": (2, 2), "Perl": (2, 2), "Ruby": (0, 0)}


def test_repeated_search_terms_are_rejected(spark):
    arts = spark.createDataFrame([("a", "Scala")], "title string, text string")
    import pytest
    with pytest.raises(ValueError):
        mentions.rank_terms(spark, arts, Vocabulary.of(["Scala", "Scala"]))


def test_first_deliveries_drop_later_copies(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 5, 1), dt.datetime(2026, 1, 6, 1)
    # Made-up deliveries: file a arrives twice, file b once.
    rows = [("a", 1, "x y", t1), ("a", 1, "x y", t2), ("b", 1, "z", t2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string, landed_at timestamp")
    got = sorted((r.file_name, r.landed_at) for r in words.first_deliveries(lines).collect())
    assert got == [("a", t1), ("b", t2)]


def test_redelivered_files_report(spark):
    import datetime as dt
    t1, t2, t3 = (dt.datetime(2026, 1, d) for d in (5, 6, 7))
    # Made-up deliveries: a arrives three times, b once.
    rows = [("a", 1, "x", t1), ("a", 1, "x", t2), ("a", 1, "x", t3), ("b", 1, "y", t2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string, landed_at timestamp")
    got = [tuple(r) for r in words.redelivered_files(lines).collect()]
    assert got == [("a", 3, t1, t3)]
