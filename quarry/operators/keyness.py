"""Words and phrases that stand out: in the articles on a term, in a week, or beside each other.

Every operator scans the text once and reduces it to counts of words or pairs, which
are stored; all comparisons join counts with counts. A very common word is one row
per task in the shuffle, and texts or articles are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.evidence import likelihood_ratio, occurs_more, tie_key
from quarry.functions.text import DEFAULT_STOP_WORDS, normalize_word, space_tokens, terms_mentioned
from quarry.functions.time import monday, utc_date
from quarry.operators.words import first_deliveries
from quarry.sources.storage import materialize
from quarry.sources.tables import Vocabulary

# Lines of one file whose neighbouring words one task puts in order.
LINES_PER_CHUNK = 100_000
# A word in at least one of so many pairs is common. At most so many words are.
COMMON_WORDS = 200_000


def _words(text: Column, stop_words: tuple[str, ...] = ()) -> Column:
    """Normalised words of a text in order, without empty ones and stop words."""
    drop = ["", *stop_words]
    return F.filter(F.transform(space_tokens(text), normalize_word), lambda w: ~w.isin(drop))


def _top_by_score(scored: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``; equal scores go by word."""
    order = Window.partitionBy(group).orderBy(tie_key(F.col("score")).desc(), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def term_keywords(articles: DataFrame, vocab: Vocabulary, k: int = 10) -> DataFrame:
    """(term, rank, word, n_articles, score): words that set apart the articles mentioning each term.

    Articles are counted by word and by the set of terms that they mention; the sets are
    taken apart only after that. A null word stands for every article, which gives the
    number of articles with each set from the same scan.
    """
    words = F.array_distinct(_words(F.coalesce("text", F.lit("")), DEFAULT_STOP_WORDS))
    counts = materialize(
        articles.select(F.array_sort(terms_mentioned(F.col("text"), vocab.distinct_terms)).alias("terms"),
                        F.array_append(words, F.lit(None)).alias("words"))
        # In a step of its own; beside the explode, the terms would be sought again for every word.
        .select("terms", F.explode("words").alias("word"))
        .groupBy("word", "terms").agg(F.count(F.lit(1)).alias("n")))
    n_articles = counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    by_term = counts.select("word", F.explode("terms").alias("term"), "n").groupBy("word", "term").agg(
        F.sum("n").alias("n"))
    everywhere = counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n_everywhere"))
    sizes = by_term.where("word IS NULL").select("term", F.col("n").alias("total"))  # a row for each term
    compared = (by_term.where("word IS NOT NULL").where(F.col("word") != F.lower("term"))
                .join(everywhere, "word").join(sizes, "term"))
    table = (F.col("n"), F.col("total"), F.col("n_everywhere") - F.col("n"), F.lit(n_articles) - F.col("total"))
    scored = compared.where(occurs_more(*table)).withColumn("score", likelihood_ratio(*table))
    return _top_by_score(scored, "term", k).select("term", "rank", "word", F.col("n").alias("n_articles"), "score")


def word_trends(lines: DataFrame, k: int = 10) -> DataFrame:
    """(week, rank, word, n, previous_n, score): words that rose most against the latest earlier week with words.

    Only the first delivery of each file counts. Weeks begin on Monday 00:00 UTC.
    """
    words = _words(F.col("value"), DEFAULT_STOP_WORDS)
    counts = materialize(first_deliveries(lines)
                         .select(monday(utc_date(F.col("landed_at"))).alias("week"), words.alias("words"))
                         .select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.orderBy("week")  # a row for each week
    weeks = counts.groupBy("week").agg(F.sum("n").alias("total")).select(
        "week", "total", F.lag("week").over(earlier).alias("previous"), F.lag("total").over(earlier).alias("previous_total"))
    before = counts.select(F.col("week").alias("previous"), "word", F.col("n").alias("previous_n"))
    compared = (counts.join(weeks.where("previous IS NOT NULL"), "week").join(before, ["previous", "word"], "left")
                .withColumn("previous_n", F.coalesce("previous_n", F.lit(0).cast("long"))))
    table = [F.col(c) for c in ("n", "total", "previous_n", "previous_total")]
    scored = compared.where(occurs_more(*table)).withColumn("score", likelihood_ratio(*table))
    return _top_by_score(scored, "week", k).select("week", "rank", "word", "n", "previous_n", "score")


def neighbour_counts(lines: DataFrame, skip: tuple[str, ...] = DEFAULT_STOP_WORDS,
                     lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """(first_word, second_word, n): how often two words follow each other in a file, across line ends too.

    Of each line only its first and last word are put in order, in chunks of lines, then
    chunk after chunk, so that a very long file is not one task's work. Pairs inside lines
    and across their ends are counted together, so each pair is shuffled once.
    """
    split = materialize(first_deliveries(lines)
                        .select("file_name", F.col("line_no").cast("int"), _words(F.col("value")).alias("words"))
                        .where(F.size("words") > 0))
    # A line stored twice has one place in its file.
    edges = split.select(
        "file_name", "line_no", F.floor(F.col("line_no") / lines_per_chunk).alias("chunk"),
        F.get("words", F.lit(0)).alias("first_word"), F.element_at("words", -1).alias("second_word"),
    ).repartition("file_name", "chunk").distinct()
    chunks = edges.groupBy("file_name", "chunk").agg(F.min_by("first_word", "line_no").alias("first_word"),
                                                     F.max_by("second_word", "line_no").alias("second_word"))

    def joints(ends_in_order: DataFrame, by: list[str], order: str) -> DataFrame:
        before = F.lag("second_word").over(Window.partitionBy(*by).orderBy(order))
        return ends_in_order.select(before.alias("first_word"), F.col("first_word").alias("second_word")).where(
            "first_word IS NOT NULL")

    inside = F.transform(F.slice("words", F.lit(2), F.size("words") - 1), lambda w, i: F.struct(
        F.get("words", i).alias("first_word"), w.alias("second_word")))
    pairs = (split.select(F.explode(inside).alias("p")).select("p.*")
             .union(joints(edges, ["file_name", "chunk"], "line_no")).union(joints(chunks, ["file_name"], "chunk")))
    return (pairs.where(~F.col("first_word").isin(*skip) & ~F.col("second_word").isin(*skip))
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")))


def phrases(pairs: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
    """(first_word, second_word, n, score): pairs of ``neighbour_counts`` that stand together more often than chance.

    Most pairs consist of common words. Words that begin or end at least one in ``common``
    pairs are at most ``common``, however long the text, so their totals go to every task;
    only pairs with a rarer word are shuffled to the totals of their words.
    """
    pairs = materialize(pairs)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts = materialize(pairs.groupBy("first_word").agg(F.sum("n").alias("n_first")))
    seconds = materialize(pairs.groupBy("second_word").agg(F.sum("n").alias("n_second")))
    looked_up = (pairs.join(F.broadcast(firsts.where(F.col("n_first") * common >= total)), "first_word", "left")
                 .join(F.broadcast(seconds.where(F.col("n_second") * common >= total)), "second_word", "left"))
    both_common = F.col("n_first").isNotNull() & F.col("n_second").isNotNull()
    rarer = looked_up.where(~both_common).select("first_word", "second_word", "n")
    compared = looked_up.where(both_common).unionByName(rarer.join(firsts, "first_word").join(seconds, "second_word"))
    # The second word after the first one, against the second word after any other.
    table = (F.col("n"), F.col("n_first"), F.col("n_second") - F.col("n"), F.lit(total) - F.col("n_first"))
    return compared.where(occurs_more(*table)).select(
        "first_word", "second_word", "n", likelihood_ratio(*table).alias("score"))


def top_phrases(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best phrases with their rank; equal scores go by the words."""
    order = [tie_key(F.col("score")).desc(), F.asc("first_word"), F.asc("second_word")]
    return scored.orderBy(*order).limit(k).select(
        "first_word", "second_word", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "n", "score")
