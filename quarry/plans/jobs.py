"""Whole jobs: read raw input from paths, write durable outputs, return the result.

These are the end-to-end entry points a scheduler would run. Each one reads
its input once, writes what it promises (tables, quarantines, text output)
to folders the caller names, and returns the final result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.operators import links, mentions, threads, words
from quarry.sources.dumps import Ingested, ingest_articles, ingest_postings
from quarry.sources.sinks import write_counts_text
from quarry.sources.storage import ensure_checkpoint_dir, materialize
from quarry.sources.tables import Vocabulary, read_text_lines


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", column: str = "line") -> DataFrame:
    """Lines of raw input as column ``column``.

    ``fmt='text'`` reads text files one row per line; ``'parquet'`` reads a
    table that already has the column. A missing path fails the job.
    """
    if fmt == "text":
        return read_text_lines(spark, path).select(F.col("value").alias(column))
    if fmt == "parquet":
        return spark.read.parquet(path).select(column)
    raise ValueError(f"unsupported input format {fmt!r}")


def rank_terms_job(spark: SparkSession, dump: DataFrame, vocab: Vocabulary, folder: str,
                   mode: str = "errorifexists") -> tuple[DataFrame, Ingested]:
    """Parse the article dump (quarantining bad lines), then rank every term.

    Returns the ranking (term, n_articles, rank; zeros included, ties by
    larger position) and the ingest outputs written under ``folder``.
    """
    ingested = ingest_articles(spark, dump, folder, mode)
    return mentions.rank_terms(spark, ingested.rows, vocab), ingested


def refresh_articles_job(spark: SparkSession, stored: DataFrame, dump: DataFrame, vocab: Vocabulary, folder: str,
                         mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Bring stored articles up to date with a newer dump.

    Writes the parsed dump with its quarantine to ``<folder>/dump`` and the updated
    articles to ``<folder>/articles``. Returns how each term's count and rank change, and
    the updated articles.
    """
    newer = ingest_articles(spark, dump, f"{folder}/dump", mode).rows
    mentions.updated_articles(stored, newer).write.mode(mode).parquet(f"{folder}/articles")
    updated = spark.read.parquet(f"{folder}/articles")
    return mentions.ranking_changes(spark, stored, updated, vocab), updated


def article_importance_job(spark: SparkSession, dump: DataFrame, folder: str,
                           mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Parse the article dump and score each page by the pages that name it.

    Writes the parsed dump with its quarantine to ``<folder>/dump`` and the links between pages to
    ``<folder>/links``. Returns (title, n_links, n_linked_from, score), and the links.
    """
    articles = ingest_articles(spark, dump, f"{folder}/dump", mode).rows
    links.page_links(articles).write.mode(mode).parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    return links.page_scores(articles, found), found


def word_count_job(spark: SparkSession, lines: DataFrame, output_folder: str,
                   mode: str = "overwrite", k: int = 10, value_col: str = "value") -> DataFrame:
    """Count words, write every count as '(word,n)' text, return the top ``k``.

    Counts are checkpointed once, so the text output and the top-k read the
    same materialised counts instead of recounting the input. By default the
    job replaces earlier output in ``output_folder``; ``mode='errorifexists'``
    refuses to write into an existing folder instead.
    """
    ensure_checkpoint_dir(spark)
    counts = words.word_count(lines, value_col=value_col).checkpoint(eager=True)
    write_counts_text(counts, output_folder, mode)
    return words.top_words(counts, k, with_rank=False)


@dataclass(frozen=True)
class ClusteringRun:
    summary: DataFrame
    ingested: Ingested
    result: cl.KMeansResult


def cluster_postings_job(spark: SparkSession, posting_lines: DataFrame, vocab: Vocabulary,
                         folder: str, literal: bool = False, spread: int = cl.DEFAULT_SPREAD,
                         k: int = cl.DEFAULT_K, seed: int = cl.DEFAULT_SEED,
                         mode: str = "errorifexists") -> ClusteringRun:
    """Posting lines to cluster summary.

    Parse and quarantine lines, keep one row per id, build points from the
    best answer score, seed, run k-means to convergence (or 120 passes) and
    summarise each non-empty cluster ordered by median then cluster id.
    ``literal=True`` instead uses the question's own score, never moves the
    seeds and reports whole-number shares.
    """
    ingested = ingest_postings(spark, posting_lines, folder, mode)
    # Points already count each id once (questions are de-duplicated, and a
    # repeated answer cannot change a maximum), so no separate pass over all
    # postings is needed to remove repeats.
    points = materialize(
        threads.post_vectors(ingested.rows, vocab, spread, "score" if literal else "high_score"))
    seeds = cl.centres_of(cl.seed_centres(points, vocab, k, spread, seed))
    weighted = cl.weighted_points(points)
    result = cl.kmeans(weighted, seeds, update=not literal)
    summary = (cl.cluster_stats(weighted, result.centres, vocab, spread, integer_share=literal)
               .orderBy("median", "cluster_id"))
    return ClusteringRun(summary, ingested, result)


def classify_postings_job(spark: SparkSession, posting_lines: DataFrame, vocab: Vocabulary, centres: str, folder: str,
                          spread: int = cl.DEFAULT_SPREAD, mode: str = "errorifexists") -> tuple[DataFrame, Ingested]:
    """Place the answered questions of new posting lines in clusters fitted earlier.

    ``centres`` is a table stored by ``save_centres``; the new posts do not move it.
    Returns (question_id, tag, high_score, cluster_id), and the postings and quarantine
    written to ``folder``.
    """
    ingested = ingest_postings(spark, posting_lines, folder, mode)
    questions = threads.tagged_high_scores(ingested.rows, vocab).select(
        "question_id", "tag", "high_score", (F.col("pos").cast("bigint") * spread).alias("x"), F.col("high_score").alias("y"))
    placed = cl.assign_clusters(questions, cl.load_centres(spark, centres))
    return placed.select("question_id", "tag", "high_score", F.col("cluster_id").cast("int")), ingested
