"""Streaming transformations: tokens, running counts, mentions, best answers, ages.

Each function turns a streaming DataFrame into another, using the same
column expressions as the batch operators so a stream's final result equals
the batch result over the same rows, whatever the batching. Aggregations
keep their state in Spark's state store (one row per key); partial
aggregation within each micro-batch runs before the state shuffle, so a hot
key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_int
from quarry.functions.text import DEFAULT_STOP_WORDS, SPACE, space_tokens, split_pieces, terms_mentioned
from quarry.functions.time import utc_date
from quarry.operators import words as batch_words
from quarry.sources.dumps import parse_article_lines
from quarry.sources.tables import Vocabulary


def stream_tokens(lines: DataFrame, value_col: str = "value", separators: str = SPACE) -> DataFrame:
    """One row per piece of each line (column ``value``), no case folding or trimming."""
    return (lines.select(F.explode_outer(split_pieces(F.col(value_col), separators)).alias("value"))
            .where(F.col("value").isNotNull()))


def running_token_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(value, count): running number of occurrences of each token."""
    return stream_tokens(lines, value_col).groupBy("value").count()


def running_word_counts(lines: DataFrame, value_col: str = "value",
                        stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """(word, n): running count of normalised words without stop words."""
    return (batch_words.words(lines, stop_words=stop_words, value_col=value_col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_k_with_rank(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of a (word, n) table with rank; applied to each complete snapshot."""
    return batch_words.top_words(counts, k)


def parsed_dump_lines(dump_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Dump lines cut into title and text, with ``reason`` set for invalid lines."""
    return parse_article_lines(dump_lines, line_col)


def running_term_mentions(parsed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, n_articles): running count of valid dump articles mentioning each term."""
    valid = parsed.where(F.col("reason").isNull())
    return (valid.select(F.explode_outer(terms_mentioned(F.col("text"), vocab.distinct_terms)).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_articles")))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """(line, reason) of invalid lines."""
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def best_answer_state(postings: DataFrame) -> DataFrame:
    """Running per-question state while questions and answers arrive in any order.

    Keyed by question id (a question's id, an answer's parent_id):
    ``has_question`` once the question was seen, its ``tag``, and the
    highest answer score so far. Repeated rows leave every field unchanged.
    """
    is_q = F.col("post_type") == 1
    is_a = (F.col("post_type") == 2) & F.col("parent_id").isNotNull()
    return (postings.where(is_q | is_a)
            .select(F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
                    is_q.cast("int").alias("q"),
                    F.when(is_q, F.col("tag")).alias("qtag"),
                    F.when(is_a, F.col("score")).alias("ascore"))
            .groupBy("question_id")
            .agg(F.max("q").alias("has_question"), F.max("qtag").alias("tag"),
                 F.max("ascore").alias("max_answer_score")))


def answered_from_state(state: DataFrame) -> DataFrame:
    """(question_id, tag, high_score) of answered questions from ``best_answer_state`` rows."""
    return (state.where((F.col("has_question") == 1) & F.col("max_answer_score").isNotNull())
            .select("question_id", "tag",
                    F.greatest(F.col("max_answer_score"), F.lit(0)).cast("bigint").alias("high_score")))


def daily_term_mentions(lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(day, term, n_mentions, n_lines): running counts by the UTC date on which a line landed.

    There is no watermark: a late line corrects its own day, however old. The state
    holds one row for each day and term.
    """
    terms = F.array(*[F.lit(t) for t in vocab.distinct_terms]).cast("array<string>")
    found = F.filter(space_tokens(F.col("value")), lambda p: F.array_contains(terms, p))
    return (lines.select(utc_date(F.col("landed_at")).alias("day"), found.alias("found"))
            .select("day", "found", F.explode_outer(F.array_distinct("found")).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("day", "term")
            .agg(F.sum(F.size(F.filter("found", lambda p: p == F.col("term")))).alias("n_mentions"),
                 F.count(F.lit(1)).alias("n_lines")))


def parse_people(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(name, age) of each non-empty line, read as a headerless CSV record.

    Double quotes enclose a field that holds a comma. Missing and empty fields are
    null, further fields are ignored, and an age that is no plain integer is null.
    """
    record = F.from_csv(F.col(line_col), F.lit("name string, age string"), {"sep": ",", "quote": '"'})
    return (lines.where(F.col(line_col) != "").select(record.alias("r"))
            .select("r.name", strict_int(F.col("r.age")).alias("age")))


def people_age_counts(people: DataFrame) -> DataFrame:
    """(age, n): running number of people per age; a null age is its own group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))
