"""Which articles mention which vocabulary terms: filters, indexes and rankings.

A text mentions a term when cutting it at single U+0020 spaces gives a piece
equal to the term, case-sensitively; tabs and newlines do not cut, and null
text mentions nothing. Terms are never read as patterns.

Every operator splits each text once and intersects the pieces with the
vocabulary held as literals (see ``Vocabulary``), so there is no join
against the vocabulary and no per-term rescan. Counts use partial
aggregation before the shuffle, which keeps a hot term cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import has_token, register_has_token, space_tokens, terms_mentioned
from quarry.operators.chunks import CHUNK_ROWS, chunked
from quarry.sources.tables import Vocabulary


def filter_mentions(articles: DataFrame, term: str = "Java") -> DataFrame:
    """Article rows whose text mentions ``term``; repeated rows stay repeated."""
    return articles.where(has_token(F.col("text"), term)).select("title", "text")


def term_article_count(articles: DataFrame, term: str = "Java") -> DataFrame:
    """One row: the term and the number of article rows mentioning it (0 if none)."""
    return articles.agg(F.count_if(has_token(F.col("text"), term)).alias("n_articles")) \
        .select(F.lit(term).alias("term"), F.col("n_articles").cast("bigint"))


def with_mentions(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Articles plus ``terms``: the distinct vocabulary terms each one mentions."""
    return articles.withColumn("terms", terms_mentioned(F.col("text"), vocab.distinct_terms))


def mention_pairs(articles: DataFrame, vocab: Vocabulary, keep: tuple[str, ...] = ("title",)) -> DataFrame:
    """One row per article row and term it mentions: ``term`` plus the ``keep`` columns."""
    # The outer form avoids an inferred size filter that would repeat the
    # split of every text; articles without mentions give a null term, dropped here.
    return (with_mentions(articles, vocab).select(*keep, F.explode_outer("terms").alias("term"))
            .where(F.col("term").isNotNull()))


def join_articles_terms(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, pos, title) per article row and term it mentions."""
    return mention_pairs(articles, vocab).select(
        "term", vocab.pos_of(F.col("term")).alias("pos"), "title")


def inverted_index(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Bag index: (term, title, text) per article row mentioning the term.

    Kept as rows rather than one nested list per term, so a term mentioned
    by a large share of articles never has to fit in one row.
    """
    return mention_pairs(articles, vocab, ("title", "text")).select("term", "title", "text")


def term_counts(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, n_articles) for every term mentioned at least once."""
    return (mention_pairs(articles, vocab, ())
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_articles")))


def _ranked_by_count_then_term(counts: DataFrame) -> DataFrame:
    # At most one row per vocabulary term, so a global window is cheap.
    order = Window.orderBy(F.desc("n_articles"), F.asc("term"))
    return counts.select("term", F.col("n_articles").cast("bigint"),
                         F.row_number().over(order).cast("int").alias("rank"))


def rank_terms(spark: SparkSession, articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All vocabulary terms by article count, zeros included.

    Ties are broken by the larger vocabulary position first.
    """
    vocab.require_search_terms()
    counts = term_counts(articles, vocab)
    # counts has at most one row per vocabulary term: a bounded broadcast side.
    joined = vocab.frame(spark).join(F.broadcast(counts), "term", "left").select(
        "term", "pos", F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"))
    order = Window.orderBy(F.desc("n_articles"), F.desc("pos"))
    return joined.select("term", "n_articles", F.row_number().over(order).cast("int").alias("rank"))


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """Terms of a bag index by entry count, ties by term; no zero rows."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n_articles"))
    return _ranked_by_count_then_term(counts)


def rank_terms_fused(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mentioned terms by article count straight from the articles, ties by term."""
    vocab.require_search_terms()
    return _ranked_by_count_then_term(term_counts(articles, vocab))


def index_titles_nested(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, titles): sorted titles of all article rows mentioning each term.

    The list for a term holds one title per mentioning row, so its size is
    that term's article count; ``title_chunks`` has no such limit.
    """
    return (mention_pairs(articles, vocab)
            .groupBy("term").agg(F.array_sort(F.collect_list("title")).alias("titles")))


def title_chunks(articles: DataFrame, vocab: Vocabulary, size: int = CHUNK_ROWS) -> DataFrame:
    """(term, chunk, titles): as ``index_titles_nested``, with at most ``size`` titles in a row.

    A term's rows in order of ``chunk`` hold all its titles, sorted.
    """
    return chunked(mention_pairs(articles, vocab), "term", ["title"], F.col("title"), size).withColumnRenamed(
        "values", "titles")


INVERTED_INDEX_SET_SQL = """
WITH pairs AS (
  SELECT term, title, text
  FROM {articles} LATERAL VIEW explode(:terms) e AS term
  WHERE {fn}(text, term)
), articles_with_terms AS (
  SELECT title, text, collect_set(term) AS terms
  FROM pairs
  GROUP BY title, text
)
SELECT term, title, text
FROM articles_with_terms LATERAL VIEW explode(terms) e AS term
"""


def inverted_index_set(spark: SparkSession, articles: DataFrame, vocab: Vocabulary,
                       fn: str = "has_token") -> DataFrame:
    """Set index in SQL: (term, title, text) per distinct mentioning article.

    Uses the mention test registered as SQL function ``fn``, applied to
    each row and term of the short term list (no join). Identical
    (title, text) rows collapse to one by grouping on the article with the
    set of its terms: the pairs of one article are combined inside each
    task first, so a text crosses the shuffle once, not once per term.
    """
    register_has_token(spark, fn)
    query = INVERTED_INDEX_SET_SQL.replace("{fn}", fn)
    return spark.sql(query, args={"terms": F.array(*[F.lit(t) for t in vocab.distinct_terms])},
                     articles=articles.select("title", "text"))


HAS_TOKEN_PAIRS_SQL = """
SELECT title, term, {fn}(text, term) AS has_token
FROM {articles} LATERAL VIEW explode(:terms) e AS term
"""


def has_token_pairs(spark: SparkSession, articles: DataFrame, vocab: Vocabulary,
                    fn: str = "has_token") -> DataFrame:
    """The SQL mention test for every article row and vocabulary term.

    One row per article row and term (rows x terms), produced by exploding
    the short term list on each row rather than by a join.
    """
    register_has_token(spark, fn)
    query = HAS_TOKEN_PAIRS_SQL.replace("{fn}", fn)
    return spark.sql(query, args={"terms": F.array(*[F.lit(t) for t in vocab.terms])},
                     articles=articles.select("title", "text"))


def rank_terms_from_set_index(set_index: DataFrame) -> DataFrame:
    """Terms by number of distinct mentioning articles, ties by term."""
    counts = set_index.groupBy("term").agg(F.count(F.lit(1)).alias("n_articles"))
    return _ranked_by_count_then_term(counts)


def term_cooccurrence(articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term_a, term_b, n_articles) for term pairs mentioned together, pos(a) < pos(b).

    Articles are first counted per distinct set of mentioned positions
    (partial aggregation keeps this small); pairs are expanded only on those
    aggregated sets, so no per-article pair rows are produced.
    """
    vocab.require_search_terms()
    positions = F.array_sort(F.transform(
        terms_mentioned(F.col("text"), vocab.distinct_terms), lambda t: vocab.pos_of(t)))
    # No filter on the set size: it would be pushed down and split every
    # text a second time; sets of fewer than two terms simply yield no pairs.
    sets = articles.select(positions.alias("ps")).groupBy("ps").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform(
        F.col("ps"),
        lambda a, i: F.transform(F.slice(F.col("ps"), i + 2, F.size("ps")),
                                 lambda b: F.struct(a.alias("a"), b.alias("b")))))
    exploded = sets.select(F.explode(pairs).alias("p"), "n")
    return (exploded.groupBy(F.col("p.a").alias("pos_a"), F.col("p.b").alias("pos_b"))
            .agg(F.sum("n").alias("n_articles"))
            .select(vocab.term_at(F.col("pos_a")).alias("term_a"),
                    vocab.term_at(F.col("pos_b")).alias("term_b"),
                    F.col("n_articles").cast("bigint")))


def term_token_frequency(spark: SparkSession, articles: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, n_tokens, n_articles) for every vocabulary term, zeros included.

    ``n_tokens`` counts every piece equal to the term; ``n_articles`` counts
    article rows with at least one.
    """
    vocab.require_search_terms()
    terms = F.array(*[F.lit(t) for t in vocab.terms])
    matched = F.filter(space_tokens(F.col("text")), lambda p: F.array_contains(terms, p))
    per_article = (articles.select(matched.alias("m"))
                   .select(F.explode_outer(F.array_distinct("m")).alias("term"), "m")
                   .where(F.col("term").isNotNull())
                   .select("term", F.size(F.filter("m", lambda p: p == F.col("term"))).alias("k")))
    counts = per_article.groupBy("term").agg(F.sum("k").alias("n_tokens"),
                                             F.count(F.lit(1)).alias("n_articles"))
    return (vocab.frame(spark).join(F.broadcast(counts), "term", "left")
            .select("term",
                    F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
                    F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles")))


def top_articles_per_term(articles: DataFrame, vocab: Vocabulary, k: int = 10) -> DataFrame:
    """(term, rank, title, n_mentions): the ``k`` articles that mention each term most often.

    Rows with the same title and text are one article. Ties go to the smaller title;
    articles with equal titles and counts give equal rows, so their texts never need to be
    compared, and only a digest of each text takes part in the shuffle.
    """
    terms = F.array(*[F.lit(t) for t in vocab.require_search_terms().distinct_terms]).cast("array<string>")
    matched = F.filter(space_tokens(F.col("text")), lambda p: F.array_contains(terms, p))
    per_article = (articles.select("title", F.sha2(F.col("text").cast("binary"), 256).alias("text_id"), matched.alias("m"))
                   .select("title", "text_id", F.explode_outer(F.array_distinct("m")).alias("term"), "m")
                   .where(F.col("term").isNotNull())
                   .select("term", "title", "text_id",
                           F.size(F.filter("m", lambda p: p == F.col("term"))).cast("bigint").alias("n_mentions"))
                   .distinct())
    order = Window.partitionBy("term").orderBy(F.desc("n_mentions"), F.asc("title"), F.asc("text_id"))
    return (per_article.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("term", "rank", "title", "n_mentions"))


def updated_articles(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """All ``newer`` articles, and the ``stored`` rows that they do not replace.

    A stored row is replaced by a newer article with the same title; articles without a
    title, by one that has the same text too. Everything compares exactly.
    """
    text = F.when(F.col("title") == "", F.col("text")).otherwise(F.lit(""))
    keys = newer.select("title", text.alias("own_text"))
    kept = stored.select("title", "text", text.alias("own_text")).join(keys, ["title", "own_text"], "left_anti")
    return newer.select("title", "text").unionByName(kept.select("title", "text"))


def ranking_changes(spark: SparkSession, before: DataFrame, after: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, n_before, n_after, rank_before, rank_after): the ranking of every term over two sets of articles."""
    def ranked(articles: DataFrame, when: str) -> DataFrame:
        return rank_terms(spark, articles, vocab).select(
            "term", F.col("n_articles").alias(f"n_{when}"), F.col("rank").alias(f"rank_{when}"))

    return ranked(before, "before").join(ranked(after, "after"), "term").select(
        "term", "n_before", "n_after", "rank_before", "rank_after")
