"""Clustering jobs over a folder of tables (``postings``, ``posting_lines``, ``vocabulary``).

Points are answered questions tagged with a vocabulary language:
x = position * 50,000 and y = best answer score floored at 0. Seeds are three
points per language by the md5 order of '42:<id>'. Each function takes a
session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import clustering as cl
from quarry.operators import threads
from quarry.plans import jobs
from quarry.sources.storage import materialize, run_folder
from quarry.sources.tables import Vocabulary, read_table, read_vocabulary


def _points(spark: SparkSession, root: str) -> tuple[DataFrame, Vocabulary]:
    """Points, materialised once: seeding, k-means and summaries all read them."""
    vocab = read_vocabulary(spark, root)
    postings = read_table(spark, root, "postings").select(
        "post_type", "id", "parent_id", "score", "tag")
    return materialize(threads.post_vectors(postings, vocab)), vocab


def _seeds(spark: SparkSession, root: str) -> tuple[DataFrame, Vocabulary, list[tuple]]:
    points, vocab = _points(spark, root)
    return points, vocab, cl.centres_of(cl.seed_centres(points, vocab))


def _final(spark: SparkSession, root: str, update: bool = True):
    points, vocab, seeds = _seeds(spark, root)
    weighted = cl.weighted_points(points)
    return points, vocab, weighted, cl.kmeans(weighted, seeds, update=update)


def sample_stratified(spark: SparkSession, root: str) -> DataFrame:
    """Three points per language by seeded hash order."""
    points, vocab = _points(spark, root)
    return cl.sample_stratified(points, vocab, 3)


def sample_uniform(spark: SparkSession, root: str) -> DataFrame:
    """45 points overall by seeded hash order."""
    points, _ = _points(spark, root)
    return cl.sample_uniform(points, 45)


def seed_centres(spark: SparkSession, root: str) -> DataFrame:
    """The 45 initial centres, numbered by language then hash order."""
    points, vocab = _points(spark, root)
    return cl.seed_centres(points, vocab)


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each point's nearest seed centre."""
    points, _, seeds = _seeds(spark, root)
    return cl.assign_clusters(points, seeds).select("id", "cluster_id")


def squared_distance(spark: SparkSession, root: str) -> DataFrame:
    """Squared distance from each point to its nearest seed centre."""
    points, _, seeds = _seeds(spark, root)
    return cl.point_distances(points, seeds)


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    """One update step from the seeds: integer means per non-empty cluster."""
    points, _, seeds = _seeds(spark, root)
    return cl.cluster_means(cl.weighted_points(points), seeds, spark)


def kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Final centres of integer-mean k-means and the number of passes."""
    *_, result = _final(spark, root)
    return cl.centres_frame(spark, result)


def kmeans_literal(spark: SparkSession, root: str) -> DataFrame:
    """k-means without the update step: the seeds after one pass."""
    *_, result = _final(spark, root, update=False)
    return cl.centres_frame(spark, result)


def kmeans_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per pass and centre: old and new position and movement."""
    *_, result = _final(spark, root)
    return cl.trace_frame(spark, result)


def kmeans_float(spark: SparkSession, root: str) -> DataFrame:
    """Real-valued k-means from the seeds, run to a fixed point."""
    points, _, seeds = _seeds(spark, root)
    result = cl.kmeans_float(cl.weighted_points(points), seeds)
    return cl.float_centres_frame(spark, result)


def kmeans_float_start(spark: SparkSession, root: str) -> DataFrame:
    """Real-valued k-means from the seeds, the same on every run."""
    points, _, seeds = _seeds(spark, root)
    return cl.float_centres_frame(spark, cl.kmeans_float_start(cl.weighted_points(points), seeds))


CLUSTER_COUNTS = (15, 30, 45, 60, 75)


def choose_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """Passes, clusters in use and cost of k-means with 15 to 75 centres."""
    points, vocab = _points(spark, root)
    most = cl.seed_centres(points, vocab, max(CLUSTER_COUNTS))
    per_term = max(CLUSTER_COUNTS) // len(vocab.entries)
    all_seeds = cl.centres_of(most)  # by term, then in seeded order, so fewer seeds are the first of each term
    seeds = {k: [c for i, c in enumerate(all_seeds) if i % per_term < k // len(vocab.entries)] for k in CLUSTER_COUNTS}
    weighted = cl.weighted_points(points)
    return cl.compare_models(weighted, cl.kmeans_models(weighted, seeds))


def classify_new_questions(spark: SparkSession, root: str) -> DataFrame:
    """Fit clusters on ``postings``, store them, and place the answered questions of ``posting_lines`` in them."""
    folder, (_, vocab, _, fitted) = run_folder(spark, "classify_new_questions"), _final(spark, root)
    cl.save_centres(spark, fitted, f"{folder}/centres")
    lines = read_table(spark, root, "posting_lines").select("line")
    return jobs.classify_postings_job(spark, lines, vocab, f"{folder}/centres", f"{folder}/postings")[0]


def _stats(spark: SparkSession, root: str, integer_share: bool = False) -> DataFrame:
    _, vocab, weighted, result = _final(spark, root)
    return cl.cluster_stats(weighted, result.centres, vocab, integer_share=integer_share)


def cluster_dominant_label(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent language of each cluster."""
    return _stats(spark, root).select("cluster_id", "label")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Number of points in each cluster."""
    return _stats(spark, root).select("cluster_id", "size")


def cluster_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each cluster's points in its dominant language."""
    return _stats(spark, root).select("cluster_id", "percent")


def cluster_share_literal(spark: SparkSession, root: str) -> DataFrame:
    """Dominant share with integer division first (0 or 100)."""
    return _stats(spark, root, integer_share=True).select("cluster_id", "percent")


def cluster_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median y of each cluster."""
    return _stats(spark, root).select("cluster_id", "median")


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Label, percent, size and median per cluster, ordered by median."""
    return _stats(spark, root).orderBy("median", "cluster_id")


def approx_cluster_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median y of each cluster from a quantile sketch."""
    points, _, _, result = _final(spark, root)
    return cl.approx_cluster_median(points, result.centres)


def cluster_postings(spark: SparkSession, root: str) -> DataFrame:
    """Whole job from raw posting lines to the cluster summary."""
    lines = read_table(spark, root, "posting_lines").select("line")
    run = jobs.cluster_postings_job(spark, lines, read_vocabulary(spark, root),
                                    run_folder(spark, "cluster_postings"))
    return run.summary


def cluster_postings_literal(spark: SparkSession, root: str) -> DataFrame:
    """The clustering job with own scores, unmoving centres and whole-number shares."""
    lines = read_table(spark, root, "posting_lines").select("line")
    run = jobs.cluster_postings_job(spark, lines, read_vocabulary(spark, root),
                                    run_folder(spark, "cluster_postings_literal"), literal=True)
    return run.summary


SMALL_SPREAD = 100


def cluster_summary_spread100(spark: SparkSession, root: str) -> DataFrame:
    """Cluster summary with languages only 100 apart.

    Below a spread of 500 the languages overlap in x, so the 45 seeds are
    drawn overall by seeded hash order instead of three per language, and
    clusters mix languages; percent shows how mixed each one is.
    """
    vocab = read_vocabulary(spark, root)
    postings = read_table(spark, root, "postings").select("post_type", "id", "parent_id", "score", "tag")
    points = materialize(threads.post_vectors(postings, vocab, spread=SMALL_SPREAD))
    seeds = cl.centres_of(cl.seed_centres(points, vocab, spread=SMALL_SPREAD))
    weighted = cl.weighted_points(points)
    result = cl.kmeans(weighted, seeds)
    return (cl.cluster_stats(weighted, result.centres, vocab, spread=SMALL_SPREAD)
            .orderBy("median", "cluster_id"))
