"""Physical plans: no Python evaluation, pushed-down scans, per-group limits, no nested loops."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_md5
from quarry.plans import clustering, ranking, threads, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_in_hot_paths(spark, tiny):
    for df in (ranking.rank_terms(spark, tiny), words.word_count(spark, tiny),
               threads.best_answer_score(spark, tiny), ranking.inverted_index_sql(spark, tiny),
               threads.post_vectors(spark, tiny), clustering.squared_distance(spark, tiny)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_and_columns_reach_the_scan(spark, tiny):
    text = plan_text(threads.filter_questions(spark, tiny))
    assert "PushedFilters: [IsNotNull(post_type), EqualTo(post_type,1)]" in text
    scan = plan_text(threads.best_answer_score(spark, tiny))
    assert "accepted_id" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_mentions_need_no_join_or_nested_loop(spark, tiny):
    for df in (ranking.join_articles_terms(spark, tiny), ranking.sql_has_token(spark, tiny),
               ranking.inverted_index_sql(spark, tiny)):
        text = plan_text(df)
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_stratified_sample_limits_before_shuffle(spark, tiny):
    points = threads.post_vectors(spark, tiny)
    w = Window.partitionBy("x").orderBy("_h", "id")
    df = (points.withColumn("_h", seeded_md5(F.col("id")))
          .withColumn("rank", F.row_number().over(w)).where("rank <= 3"))
    assert "WindowGroupLimit" in plan_text(df)


def test_answers_aggregate_before_join(spark, tiny):
    text = optimized(threads.best_answer_score(spark, tiny))
    join_at = text.index("Join")
    assert "Aggregate" in text[join_at:]


def test_small_kmeans_pass_needs_no_shuffle(spark, tiny):
    from quarry.functions.geometry import nearest_centre
    from quarry.operators import clustering as cl
    points = threads.post_vectors(spark, tiny)
    weighted = cl.weighted_points(points)
    one_pass = (weighted.select(nearest_centre("x", "y", [(0, 0), (50000, 3)]).getField("cluster_id").alias("c"), "w")
                .groupBy("c").agg(F.sum("w")))
    assert "Exchange" not in plan_text(one_pass)


def test_ranking_scans_articles_once(spark, tiny):
    text = plan_text(ranking.rank_terms(spark, tiny))
    assert text.count("articles.parquet") == 1
