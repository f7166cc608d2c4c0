"""Q&A jobs over a folder of tables (``postings``, ``posting_lines``, ``vocabulary``).

Each function takes a session and the folder holding the tables and returns
the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats, threads
from quarry.operators.clustering import DEFAULT_SPREAD
from quarry.sources.dumps import ingest_postings as ingest_posting_lines
from quarry.sources.storage import run_folder
from quarry.sources.tables import read_table, read_vocabulary


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postings").select(
        "post_type", "id", "accepted_id", "parent_id", "score", "tag")


def filter_questions(spark: SparkSession, root: str) -> DataFrame:
    """Question posts, one row per id."""
    return threads.filter_questions(_postings(spark, root))


def filter_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer posts naming a parent, one row per id."""
    return threads.filter_answers(_postings(spark, root))


def join_question_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every question paired with each of its answers."""
    return threads.join_question_answers(_postings(spark, root))


def group_threads(spark: SparkSession, root: str) -> DataFrame:
    """Each answered question with its answers nested and sorted by id."""
    return threads.group_threads(_postings(spark, root))


def thread_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Each answered question with its answers in arrays of bounded size."""
    return threads.thread_chunks(_postings(spark, root))


def best_answer_score(spark: SparkSession, root: str) -> DataFrame:
    """Best answer score, floored at 0, of each answered question."""
    return threads.best_answer_score(_postings(spark, root))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions without any answer."""
    return threads.unanswered_questions(_postings(spark, root))


def orphan_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers whose parent question does not exist, written to a quarantine table."""
    folder = run_folder(spark, "orphan_answers")
    threads.orphan_answers(_postings(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


def dedupe_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings with one row per id, written as a table and read back."""
    folder = run_folder(spark, "dedupe_postings")
    threads.dedupe_postings(_postings(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


def thread_answer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Answer count, best raw score and accepted answer's score per answered question."""
    return threads.thread_answer_stats(_postings(spark, root))


def tag_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vocabulary language: questions, answered ones, median best score."""
    return threads.tag_score_summary(_postings(spark, root), read_vocabulary(spark, root), spark)


def column_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of postings.score over every stored row."""
    return stats.column_sum(_postings(spark, root), "score")


def column_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest postings.score."""
    return stats.column_max(_postings(spark, root), "score")


def encode_tags(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose tag is exactly a vocabulary term, with its position."""
    return threads.encode_tags(_postings(spark, root), read_vocabulary(spark, root))


def post_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Points (id, x = pos * 50,000, y = floored best answer score)."""
    return threads.post_vectors(_postings(spark, root), read_vocabulary(spark, root))


def post_vectors_literal(spark: SparkSession, root: str) -> DataFrame:
    """Points with y = the question's own score."""
    return threads.post_vectors(_postings(spark, root), read_vocabulary(spark, root), score="score")


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of best answer scores per language."""
    vocab = read_vocabulary(spark, root)
    points = threads.post_vectors(_postings(spark, root), vocab)
    return stats.approx_score_quantiles(points, vocab, DEFAULT_SPREAD)


def ingest_postings(spark: SparkSession, root: str) -> DataFrame:
    """Typed postings parsed from ``posting_lines``; bad lines are quarantined."""
    lines = read_table(spark, root, "posting_lines").select("line")
    return ingest_posting_lines(spark, lines, run_folder(spark, "ingest_postings")).rows


def tag_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per vocabulary term: exactly tagged questions and case or space variants."""
    return threads.tag_variants(_postings(spark, root), read_vocabulary(spark, root), spark)


def posting_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """(reason, n_lines): why posting lines were set aside, from one ingest run."""
    lines = read_table(spark, root, "posting_lines").select("line")
    quarantine = ingest_posting_lines(spark, lines, run_folder(spark, "posting_quarantine")).quarantine
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def repeated_posting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Posting ids stored more than once, with the number of copies."""
    return threads.repeated_posting_ids(_postings(spark, root))


def first_answer_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Per vocabulary term: how often the first answer is a best one, and how often chance would make it so."""
    return threads.first_answer_advantage(_postings(spark, root), read_vocabulary(spark, root))
