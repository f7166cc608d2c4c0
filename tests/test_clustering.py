"""Sampling and k-means against brute-force Python versions of the same rules."""

from __future__ import annotations

import hashlib

import pytest

from quarry.operators import clustering as cl
from quarry.operators import threads
from quarry.sources.tables import read_table, read_vocabulary


@pytest.fixture(scope="module")
def setup(spark, tiny):
    vocab = read_vocabulary(spark, tiny)
    points = threads.post_vectors(read_table(spark, tiny, "postings"), vocab).cache()
    local = [(r.id, r.x, r.y) for r in points.collect()]
    return vocab, points, local


def md5_key(i):
    return hashlib.md5(f"42:{i}".encode()).hexdigest()


def brute_seeds(local, vocab, n=3):
    seeds = []
    for pos, _ in vocab.entries:
        group = sorted((p for p in local if p[1] == pos * 50000), key=lambda p: (md5_key(p[0]), p[0]))
        assert len(group) >= n
        seeds += [(p[1], p[2]) for p in group[:n]]
    return seeds


def nearest(p, centres):
    return min(range(len(centres)), key=lambda i: ((p[0] - centres[i][0]) ** 2 + (p[1] - centres[i][1]) ** 2, i))


def tdiv(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def brute_kmeans(local, seeds, max_passes=120, threshold=20.0):
    centres = list(seeds)
    passes = 0
    while True:
        passes += 1
        groups = {}
        for _, x, y in local:
            groups.setdefault(nearest((x, y), centres), []).append((x, y))
        new = [(tdiv(sum(p[0] for p in groups[i]), len(groups[i])), tdiv(sum(p[1] for p in groups[i]), len(groups[i])))
               if i in groups else c for i, c in enumerate(centres)]
        moved = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(centres, new))
        centres = new
        if moved < threshold or passes >= max_passes:
            return centres, passes


def test_seeds_match_brute_force(setup):
    vocab, points, local = setup
    assert cl.centres_of(cl.seed_centres(points, vocab)) == brute_seeds(local, vocab)


def test_uniform_sample_matches_brute_force(setup):
    _, points, local = setup
    got = [r.id for r in cl.sample_uniform(points, 45).orderBy("rank").collect()]
    assert got == [p[0] for p in sorted(local, key=lambda p: (md5_key(p[0]), p[0]))[:45]]


def test_kmeans_matches_brute_force(setup):
    vocab, points, local = setup
    seeds = brute_seeds(local, vocab)
    result = cl.kmeans(cl.weighted_points(points), seeds)
    want, passes = brute_kmeans(local, seeds)
    assert result.centres == want and result.passes == passes
    last = [t for t in result.trace if t[0] == result.passes]
    assert [(t[4], t[5]) for t in last] == want
    assert result.trace[-1][7] < 20.0


def test_literal_kmeans_returns_seeds_after_one_pass(setup):
    vocab, points, local = setup
    seeds = brute_seeds(local, vocab)
    result = cl.kmeans(cl.weighted_points(points), seeds, update=False)
    assert result.centres == seeds and result.passes == 1


def test_summary_matches_brute_force(setup, spark):
    vocab, points, local = setup
    centres, _ = brute_kmeans(local, brute_seeds(local, vocab))
    got = {r.cluster_id: (r.label, round(r.percent, 6), r.size, r.median)
           for r in cl.cluster_stats(cl.weighted_points(points), centres, vocab).collect()}
    groups = {}
    for _, x, y in local:
        groups.setdefault(nearest((x, y), centres), []).append((x, y))
    want = {}
    for cid, pts in groups.items():
        xs = {}
        for x, _ in pts:
            xs[x] = xs.get(x, 0) + 1
        top_x = min(xs, key=lambda x: (-xs[x], x))
        ys = sorted(y for _, y in pts)
        n = len(ys)
        med = ys[n // 2] if n % 2 else tdiv(ys[n // 2 - 1] + ys[n // 2], 2)
        want[cid] = (vocab.terms[top_x // 50000], round(100.0 * xs[top_x] / n, 6), n, med)
    assert got == want
    assert sum(v[2] for v in got.values()) == len(local)


def test_float_kmeans_is_a_fixed_point(setup):
    vocab, points, local = setup
    result = cl.kmeans_float(cl.weighted_points(points), brute_seeds(local, vocab))
    groups = {}
    for _, x, y in local:
        c = min(range(45), key=lambda i: ((x - result.centres[i][0]) ** 2 + (y - result.centres[i][1]) ** 2, i))
        groups.setdefault(c, []).append((x, y))
    for cid, pts in groups.items():
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        assert result.centres[cid][0] == pytest.approx(mx, rel=1e-6, abs=1e-9)
        assert result.centres[cid][1] == pytest.approx(my, rel=1e-6, abs=1e-9)
        assert result.sizes[cid] == len(pts)


def test_approx_median_rank_bounds(setup):
    vocab, points, local = setup
    centres, _ = brute_kmeans(local, brute_seeds(local, vocab))
    got = {r.cluster_id: r.median_estimate for r in cl.approx_cluster_median(points, centres).collect()}
    groups = {}
    for _, x, y in local:
        groups.setdefault(nearest((x, y), centres), []).append(y)
    for cid, ys in groups.items():
        n, m = len(ys), got[cid]
        assert sum(y < m for y in ys) <= n / 2 + 0.01 * n
        assert sum(y > m for y in ys) <= n / 2 + 0.01 * n


def test_edges(spark):
    pts = spark.createDataFrame([(1, 0, 1), (2, 0, -2), (3, 0, -1)], "id bigint, x bigint, y bigint")
    # Equidistant point goes to the lower cluster id.
    assert cl.assign_clusters(pts, [(0, 0), (0, 2)]).where("id = 1").first().cluster_id == 0
    means = {r.cluster_id: (r.n, r.y) for r in cl.cluster_means(
        pts.where("id > 1").groupBy("x", "y").count().withColumnRenamed("count", "w"), [(0, -5)], spark).collect()}
    assert means == {0: (2, -1)}
    # Movement of exactly the threshold is not convergence.
    w = spark.createDataFrame([(0, 0, 1), (0, 4, 1)], "x bigint, y bigint, w bigint")
    assert cl.kmeans(w, [(1, 0), (1, 4)], max_passes=3, threshold=2.0).passes == 2


def test_too_few_points_fail(spark):
    from quarry.sources.tables import Vocabulary
    pts = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 50000, 1)], "id bigint, x bigint, y bigint")
    with pytest.raises(cl.SampleTooSmall):
        cl.sample_stratified(pts, Vocabulary.of(["A", "B"]), 2)
    with pytest.raises(cl.SampleTooSmall):
        cl.sample_uniform(pts, 4)


def test_mixed_clusters_at_small_spread(spark, data_dir):
    """At spread 100 languages overlap, so clusters mix languages and shares fall below 100."""
    root = f"{data_dir}/sf0.01"
    vocab = read_vocabulary(spark, root)
    points = threads.post_vectors(read_table(spark, root, "postings"), vocab, spread=100).cache()
    local = [(r.id, r.x, r.y) for r in points.collect()]
    seeds = []
    for pos, _ in vocab.entries:
        group = sorted((p for p in local if p[1] == pos * 100), key=lambda p: (md5_key(p[0]), p[0]))
        seeds += [(p[1], p[2]) for p in group[:3]]
    assert cl.centres_of(cl.seed_centres(points, vocab, spread=100)) != seeds  # uniform below 500
    picked = cl.sample_stratified(points, vocab, 3, spread=100).orderBy("x", "rank").collect()
    assert [(r.x, r.y) for r in picked] == seeds
    weighted = cl.weighted_points(points)
    result = cl.kmeans(weighted, seeds)
    want, passes = brute_kmeans(local, seeds)
    assert result.centres == want and result.passes == passes
    stats = {r.cluster_id: r for r in cl.cluster_stats(weighted, want, vocab, spread=100).collect()}
    literal = {r.cluster_id: r.percent for r in
               cl.cluster_stats(weighted, want, vocab, spread=100, integer_share=True).collect()}
    groups = {}
    for _, x, y in local:
        groups.setdefault(nearest((x, y), want), []).append(x)
    assert any(s.percent < 100 for s in stats.values())
    for cid, xs in groups.items():
        counts = {x: xs.count(x) for x in set(xs)}
        top = min(counts, key=lambda x: (-counts[x], x))
        assert stats[cid].label == vocab.terms[top // 100]
        assert stats[cid].percent == pytest.approx(100.0 * counts[top] / len(xs))
        assert literal[cid] == (100.0 if counts[top] == len(xs) else 0.0)


def test_scores_billions_apart_get_the_right_cluster(spark):
    far = [0, 5_000_000_000, 9_000_000_000_000]
    points = spark.createDataFrame([(i, 0, y) for i, y in enumerate([1, 2_400_000_000, 2_600_000_000, 8 * 10 ** 12])],
                                   "id bigint, x bigint, y bigint")
    got = {r.id: (r.cluster_id, r.dist) for r in cl.assign_clusters(points, [(0, y) for y in far]).collect()}
    assert [got[i][0] for i in range(4)] == [0, 0, 1, 2]
    assert got[3][1] == float((10 ** 12) ** 2)
    weighted = cl.weighted_points(points)
    assert cl.cluster_sums(weighted, [(0, y) for y in far])[0] == (2, 0, 2_400_000_001)
    result = cl.kmeans(weighted, [(0, y) for y in far])
    assert result.centres == [(0, 1_200_000_000), (0, 2_600_000_000), (0, 8 * 10 ** 12)] or result.passes > 1


def test_several_models_equal_single_runs(spark):
    import random

    rng = random.Random(3)
    rows = [(i, 50_000 * rng.randrange(3), int(rng.expovariate(0.02))) for i in range(300)]
    weighted = cl.weighted_points(spark.createDataFrame(rows, "id bigint, x bigint, y bigint"))
    seeds = {k: [(x, y) for _, x, y in rows[:k]] for k in (3, 6, 9)}
    models = cl.kmeans_models(weighted, seeds)
    compared = {r.k: r for r in cl.compare_models(weighted, models).collect()}
    for k, start in seeds.items():
        alone = cl.kmeans(weighted, start)
        assert (models[k].centres, models[k].passes, models[k].sizes) == (alone.centres, alone.passes, alone.sizes)
        nearest = [min(((x - a) ** 2 + (y - b) ** 2, c) for c, (a, b) in enumerate(alone.centres)) for _, x, y in rows]
        assert compared[k].cost == sum(d for d, _ in nearest) and compared[k].passes == alone.passes
        assert compared[k].n_clusters == len({c for _, c in nearest})


def test_stored_centres_place_new_questions(spark, scratch):
    from quarry.plans import jobs
    from quarry.sources.tables import Vocabulary
    cl.save_centres(spark, cl.KMeansResult([(0, 0), (0, 100), (50_000, 0)], 4), f"{scratch}/centres")
    # Made-up lines: a repeated question, one without answers, one tagged twice, a tag outside the vocabulary.
    lines = ["1,10,,,3,Java", "1,10,,,3,Java", "2,11,,10,60", "2,12,,10,-5", "1,20,,,0,Java", "1,30,,,1,Scala",
             "1,30,,,9,Java", "2,31,,30,-7", "1,40,,,1,Perl", "2,41,,40,1", "bad"]
    placed, ingested = jobs.classify_postings_job(
        spark, spark.createDataFrame([(v,) for v in lines], "line string"), Vocabulary.of(["Java", "Scala"]),
        f"{scratch}/centres", f"{scratch}/postings")
    assert sorted(map(tuple, placed.collect())) == [(10, "Java", 60, 1), (30, "Java", 0, 0), (30, "Scala", 0, 2)]
    assert [r.line for r in ingested.quarantine.collect()] == ["bad"]


def test_real_valued_means_from_a_fixed_start(spark):
    points = spark.createDataFrame([(i, 0, y) for i, y in enumerate([0, 1, 2, 10, 11, 13, 6])], "id bigint, x bigint, y bigint")
    result = cl.kmeans_float_start(cl.weighted_points(points), [(0, 0), (0, 12), (0, 12)])
    # At first 6 is as near to 12 as to 0 and goes to the lower id; so do the points near the two equal centres.
    assert result.centres == [(0, 2.25), (0, 10.5), (0, 13)] and result.sizes == {0: 4, 1: 2, 2: 1}
