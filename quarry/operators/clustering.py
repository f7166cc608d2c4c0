"""Seeded sampling, k-means over (x, y) points, and per-cluster summaries.

Points are (id, x, y) with integer coordinates (see ``threads.post_vectors``).
Because x takes one value per language and y is a score, many points share
coordinates; k-means first collapses them to distinct (x, y, w) rows, which
are checkpointed once to the shared folder. Each pass is then one scan of
that small table, a nearest-centre expression over literal centres (no
join), and an aggregate that returns at most k rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.geometry import WIDE, nearest_centre, nearest_within_rounding, squared_distance
from quarry.functions.hashing import seeded_md5
from quarry.sources.storage import ensure_checkpoint_dir, materialize
from quarry.sources.tables import Vocabulary

DEFAULT_SPREAD = 50_000
DEFAULT_K = 45
DEFAULT_SEED = 42
CONVERGENCE_THRESHOLD = 20.0
MAX_PASSES = 120
# Below this spread languages overlap, so seeds are drawn overall, not per language.
STRATIFY_MIN_SPREAD = 500


class SampleTooSmall(ValueError):
    """Raised when a language or the whole table has fewer points than requested."""


def _hash_order(points: DataFrame, seed: int) -> DataFrame:
    return points.withColumn("_h", seeded_md5(F.col("id"), seed))


def sample_stratified(points: DataFrame, vocab: Vocabulary, n: int = 3, seed: int = DEFAULT_SEED,
                      spread: int = DEFAULT_SPREAD) -> DataFrame:
    """(id, x, y, rank): the n points per language with the smallest seeded hash, ties by id.

    Planned as a per-group limit that Spark applies inside each task before
    the shuffle, so a language holding most points ships only n rows per
    task. The at most n rows per language are checked on the driver and
    returned as a small table. Raises ``SampleTooSmall`` when a vocabulary
    language has fewer than n points.
    """
    w = Window.partitionBy("x").orderBy("_h", "id")
    picked = (_hash_order(points, seed)
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= n)
              .select("id", "x", "y", F.col("rank").cast("int")))
    rows = picked.collect()
    counts: dict[int, int] = {}
    for r in rows:
        counts[r.x] = counts.get(r.x, 0) + 1
    short = [t for p, t in vocab.entries if counts.get(p * spread, 0) < n]
    if short:
        raise SampleTooSmall(f"fewer than {n} points for: {', '.join(short)}")
    return points.sparkSession.createDataFrame(
        sorted((r.id, r.x, r.y, r.rank) for r in rows), "id bigint, x bigint, y bigint, rank int")


def sample_uniform(points: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """(id, x, y, rank): the k points with the smallest seeded hash overall, ties by id.

    A top-k: each task keeps its k smallest, one task merges them.
    """
    rows = _hash_order(points, seed).orderBy("_h", "id").limit(k).select("id", "x", "y").collect()
    if len(rows) < k:
        raise SampleTooSmall(f"only {len(rows)} points, {k} requested")
    return points.sparkSession.createDataFrame(
        [(r.id, r.x, r.y, i) for i, r in enumerate(rows, start=1)], "id bigint, x bigint, y bigint, rank int")


def seed_centres(points: DataFrame, vocab: Vocabulary, k: int = DEFAULT_K,
                 spread: int = DEFAULT_SPREAD, seed: int = DEFAULT_SEED) -> DataFrame:
    """(cluster_id, id, x, y): k initial centres.

    With ``spread >= 500``, k / (number of languages) seeds per language
    (stratified), numbered by position then hash order; otherwise k seeds
    overall in hash order. k must be a multiple of the language count.
    """
    langs = len(vocab.entries)
    if langs == 0 or k % langs != 0:
        raise ValueError(f"k={k} is not a multiple of {langs} languages")
    if spread >= STRATIFY_MIN_SPREAD:
        picked = sample_stratified(points, vocab, k // langs, seed, spread)
        order = Window.orderBy("x", "rank")
    else:
        picked = sample_uniform(points, k, seed)
        order = Window.orderBy("rank")
    # At most k rows, so a single ordered window is cheap.
    return picked.select((F.row_number().over(order) - 1).cast("int").alias("cluster_id"),
                         "id", "x", "y")


def centres_of(seeds: DataFrame) -> list[tuple[int, int]]:
    """Driver-side list of (x, y) by cluster_id from a k-row centres table."""
    rows = seeds.select("cluster_id", "x", "y").orderBy("cluster_id").collect()
    return [(int(r.x), int(r.y)) for r in rows]


def assign_clusters(points: DataFrame, centres: list[tuple], exact: bool = True) -> DataFrame:
    """Points plus ``cluster_id`` and ``dist`` of the nearest centre, ties to the lowest id."""
    near = nearest_centre("x", "y", centres, exact)
    return points.withColumn("_near", near).select(
        *points.columns,
        F.col("_near.cluster_id").alias("cluster_id"),
        F.col("_near.dist").cast("double").alias("dist"))


# Distinct (x, y) rows one k-means task handles per pass; a smaller table is
# kept in a single partition, so each pass runs as one stage with no shuffle.
ROWS_PER_TASK = 250_000


def weighted_points(points: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct (x, y) with weight w, checkpointed to the shared folder.

    The checkpoint cuts the lineage back to the raw postings, so the k-means
    passes do not recompute the joins and survive executor loss. The table
    is then spread over ceil(rows / rows_per_task) partitions and kept in
    executor memory for the repeated passes; a lost cached block is re-read
    from the checkpoint.
    """
    ensure_checkpoint_dir(points.sparkSession)
    collapsed = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
    rows = collapsed.count()
    wanted = max(1, -(-rows // rows_per_task))
    try:
        current = collapsed.rdd.getNumPartitions()
    except Exception:
        current = wanted + 1  # without RDD access, coalesce whenever it can help
    if wanted == 1 or wanted < current:
        collapsed = collapsed.coalesce(wanted)
    return collapsed.persist()


def _weighted_sum(axis: str) -> Column:
    """Sum of a coordinate over weighted points, exact beyond 64 bits."""
    return F.sum(F.col(axis).cast(WIDE) * F.col("w").cast(WIDE))


def _sums_by(weighted: DataFrame, cluster: Column) -> dict:
    rows = (weighted.select(cluster.alias("c"), "x", "y", "w").groupBy("c")
            .agg(F.sum("w").alias("n"), _weighted_sum("x").alias("sx"), _weighted_sum("y").alias("sy")).collect())
    return {r.c: (int(r.n), int(r.sx), int(r.sy)) for r in rows}


def cluster_sums(weighted: DataFrame, centres: list[tuple], exact: bool = True) -> dict[int, tuple]:
    """{cluster_id: (n, sum_x, sum_y)} of weighted points nearest each centre."""
    return _sums_by(weighted, nearest_centre("x", "y", centres, exact).getField("cluster_id"))


def cluster_sums_of_models(weighted: DataFrame, models: dict[int, list[tuple]]) -> dict[int, dict[int, tuple]]:
    """``cluster_sums`` for several sets of centres in one scan of the points."""
    places = F.array(*[F.struct(F.lit(k).alias("model"), nearest_centre("x", "y", centres)["cluster_id"].alias("c"))
                       for k, centres in models.items()])
    out: dict[int, dict[int, tuple]] = {k: {} for k in models}
    for (model, c), sums in _sums_by(weighted, F.explode(places)).items():
        out[model][c] = sums
    return out


def _trunc_div(a: int, b: int) -> int:
    """Integer division truncated toward zero (mean of -2 and -1 is -1)."""
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def _moved(centres: list[tuple], sums: dict[int, tuple]) -> list[tuple]:
    """Each centre at the truncated mean of its points; those without points stay."""
    return [(_trunc_div(sums[i][1], sums[i][0]), _trunc_div(sums[i][2], sums[i][0])) if i in sums else c
            for i, c in enumerate(centres)]


@dataclass
class KMeansResult:
    centres: list[tuple]
    passes: int
    trace: list[tuple] = field(default_factory=list)
    sizes: dict[int, int] = field(default_factory=dict)


def kmeans(weighted: DataFrame, seeds: list[tuple[int, int]], max_passes: int = MAX_PASSES,
           threshold: float = CONVERGENCE_THRESHOLD, update: bool = True) -> KMeansResult:
    """Integer-mean k-means (Lloyd's algorithm) from given seeds.

    A pass assigns every point to its nearest centre (ties to the lowest
    cluster id) and moves each centre to the truncated integer mean of its
    points; empty clusters stay. Movement is the sum over centres of the
    squared old-to-new distance; the loop stops after the first pass whose
    movement is below ``threshold`` or after ``max_passes``. With
    ``update=False`` the centres never move, so one pass runs.

    The trace holds one tuple per pass and cluster:
    (pass, cluster_id, old_x, old_y, new_x, new_y, movement, total_movement).
    """
    centres = [(int(x), int(y)) for x, y in seeds]
    trace: list[tuple] = []
    passes = 0
    sizes: dict[int, int] = {}
    while True:
        passes += 1
        if update:
            sums = cluster_sums(weighted, centres)
            new = _moved(centres, sums)
            sizes = {i: s[0] for i, s in sums.items()}
        else:
            new = list(centres)
        moves = [float((o[0] - n[0]) ** 2 + (o[1] - n[1]) ** 2) for o, n in zip(centres, new)]
        total = float(sum((o[0] - n[0]) ** 2 + (o[1] - n[1]) ** 2 for o, n in zip(centres, new)))
        trace += [(passes, i, o[0], o[1], n[0], n[1], m, total)
                  for i, (o, n, m) in enumerate(zip(centres, new, moves))]
        centres = new
        if total < threshold or passes >= max_passes:
            break
    return KMeansResult(centres, passes, trace, sizes)


def kmeans_models(weighted: DataFrame, seeds: dict[int, list[tuple]], max_passes: int = MAX_PASSES,
                  threshold: float = CONVERGENCE_THRESHOLD) -> dict[int, KMeansResult]:
    """``kmeans`` for several sets of seeds at once; every pass scans the points once for all that still move."""
    results = {k: KMeansResult([(int(x), int(y)) for x, y in s], 0) for k, s in seeds.items()}
    moving = dict(results)
    while moving:
        for k, sums in cluster_sums_of_models(weighted, {k: r.centres for k, r in moving.items()}).items():
            result, new = moving[k], _moved(moving[k].centres, sums)
            movement = sum((o[0] - n[0]) ** 2 + (o[1] - n[1]) ** 2 for o, n in zip(result.centres, new))
            result.centres, result.passes = new, result.passes + 1
            result.sizes = {i: s[0] for i, s in sums.items()}
            if movement < threshold or result.passes >= max_passes:
                del moving[k]
    return results


def compare_models(weighted: DataFrame, models: dict[int, KMeansResult]) -> DataFrame:
    """(k, passes, n_clusters, cost): clusters with points, and the summed squared distance to the final centres."""
    near = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(r.passes).alias("passes"),
                              nearest_centre("x", "y", r.centres).alias("near")) for k, r in models.items()])
    return (weighted.select(F.explode(near).alias("m"), "w").groupBy("m.k", "m.passes")
            .agg(F.count_distinct("m.near.cluster_id").cast("int").alias("n_clusters"),
                 F.sum(F.col("m.near.dist").cast("double") * F.col("w")).alias("cost")))


def kmeans_float_start(weighted: DataFrame, seeds: list[tuple]) -> KMeansResult:
    """Real-valued k-means in which rounding decides no tie, so that a start always leads to the same result.

    Ends when a pass leaves every centre where it was.
    """
    result = KMeansResult([(float(x), float(y)) for x, y in seeds], 0)
    seen: set[tuple] = set()
    while tuple(result.centres) not in seen:
        seen.add(tuple(result.centres))
        sums = _sums_by(weighted, nearest_within_rounding("x", "y", result.centres))
        result.centres = [(sums[i][1] / sums[i][0], sums[i][2] / sums[i][0]) if i in sums else c
                          for i, c in enumerate(result.centres)]
        result.passes, result.sizes = result.passes + 1, {i: s[0] for i, s in sums.items()}
    return result


def save_centres(spark: SparkSession, result: KMeansResult, path: str, mode: str = "errorifexists") -> None:
    """Store fitted centres as a table (cluster_id, x, y, passes)."""
    centres_frame(spark, result).coalesce(1).write.mode(mode).parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """The centres that ``save_centres`` stored, in order of their ids."""
    return centres_of(spark.read.parquet(path))


def kmeans_float(weighted: DataFrame, seeds: list[tuple]) -> KMeansResult:
    """Real-valued Lloyd's algorithm run until a set of centres repeats.

    Sums are exact integers and each mean is one division, so a pass that
    keeps every assignment reproduces the same centres bit for bit. Equal
    centres always lead to equal ones, so the loop also ends where rounding
    makes a few sets of centres alternate. Empty clusters keep their centre.
    """
    centres = [(float(x), float(y)) for x, y in seeds]
    seen: set[tuple] = set()
    sizes: dict[int, int] = {}
    while tuple(centres) not in seen:
        seen.add(tuple(centres))
        sums = cluster_sums(weighted, centres, exact=False)
        centres = [(sums[i][1] / sums[i][0], sums[i][2] / sums[i][0]) if i in sums else c
                   for i, c in enumerate(centres)]
        sizes = {i: s[0] for i, s in sums.items()}
    return KMeansResult(centres, len(seen), [], sizes)


def centres_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """(cluster_id, x, y, passes) of a k-means result."""
    rows = [(i, int(x), int(y), result.passes) for i, (x, y) in enumerate(result.centres)]
    return spark.createDataFrame(rows, "cluster_id int, x bigint, y bigint, passes int")


def trace_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    schema = ("pass int, cluster_id int, old_x bigint, old_y bigint, new_x bigint, new_y bigint, "
              "movement double, total_movement double")
    return spark.createDataFrame(result.trace, schema)


def cluster_means(weighted: DataFrame, centres: list[tuple], spark: SparkSession) -> DataFrame:
    """(cluster_id, n, x, y): one update step, truncated integer means per non-empty cluster."""
    near = nearest_centre("x", "y", centres).getField("cluster_id")
    return (weighted.select(near.alias("cluster_id"), "x", "y", "w")
            .groupBy("cluster_id")
            .agg(F.sum("w").alias("n"),
                 _weighted_sum("x").alias("sx"), _weighted_sum("y").alias("sy"))
            .select("cluster_id", F.col("n").cast("bigint"),
                    F.expr("sx div n").alias("x"), F.expr("sy div n").alias("y")))


def cluster_stats(weighted: DataFrame, centres: list[tuple], vocab: Vocabulary,
                  spread: int = DEFAULT_SPREAD, integer_share: bool = False) -> DataFrame:
    """(cluster_id, label, percent, size, median) per non-empty cluster.

    label is the language of the cluster's most frequent x (ties to the
    lowest x); percent is the share of points with that x (with
    ``integer_share`` it is 100 * (count div size), so 0 or 100); median is
    exact: the middle y, or the two middle values summed, halved and
    truncated toward zero.
    """
    near = nearest_centre("x", "y", centres).getField("cluster_id")
    assigned = weighted.select(near.alias("cluster_id"), "x", "y", "w")
    per_x = assigned.groupBy("cluster_id", "x").agg(F.sum("w").alias("nx"))
    dominant = per_x.groupBy("cluster_id").agg(
        F.max(F.struct(F.col("nx"), (-F.col("x")).alias("neg_x"))).alias("top"),
        F.sum("nx").alias("size"))
    medians = assigned.groupBy("cluster_id").agg(
        F.expr("percentile(y, 0.5, w)").alias("median_raw"))
    if integer_share:
        share = (F.expr("top.nx div size") * 100).cast("double")
    else:
        share = F.col("top.nx") * 100.0 / F.col("size")
    return dominant.join(medians, "cluster_id").select(
        F.col("cluster_id").cast("int"),
        vocab.term_at(F.expr(f"cast((-top.neg_x) div {int(spread)} as int)")).alias("label"),
        share.alias("percent"),
        F.col("size").cast("bigint"),
        F.col("median_raw").cast("bigint").alias("median"))


def approx_cluster_median(points: DataFrame, centres: list[tuple], accuracy: int = 10_000) -> DataFrame:
    """(cluster_id, median_estimate) from a bounded-memory quantile sketch per cluster.

    Rank error is at most size / accuracy; the estimate is always one of the
    cluster's own y values.
    """
    near = nearest_centre("x", "y", centres).getField("cluster_id")
    return (points.select(near.alias("cluster_id"), "y")
            .groupBy("cluster_id")
            .agg(F.percentile_approx("y", 0.5, accuracy).cast("bigint").alias("median_estimate")))


def point_distances(points: DataFrame, centres: list[tuple]) -> DataFrame:
    """(id, cluster_id, dist) of each point to its nearest centre, squared, as double."""
    return assign_clusters(points, centres).select("id", "cluster_id", "dist")


def float_centres_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    rows = [(i, float(x), float(y), int(result.sizes.get(i, 0)))
            for i, (x, y) in enumerate(result.centres)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, size bigint")


__all__ = [
    "KMeansResult", "SampleTooSmall", "approx_cluster_median", "assign_clusters", "centres_frame",
    "centres_of", "cluster_means", "cluster_stats", "cluster_sums", "float_centres_frame",
    "cluster_sums_of_models", "compare_models", "kmeans", "kmeans_float", "kmeans_float_start", "kmeans_models",
    "load_centres", "point_distances", "save_centres", "sample_stratified", "sample_uniform",
    "seed_centres", "squared_distance", "trace_frame", "weighted_points",
]
