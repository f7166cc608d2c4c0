"""Which articles name others by title, and how important that makes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import materialize

DAMPING = 0.85
# Passes that run as one job; the result is stored after each job.
PASSES = 4


def page_links(articles: DataFrame) -> DataFrame:
    """(title, target): each page with the other pages whose titles its texts contain.

    A page is a distinct non-empty title, with the texts of all its rows. A title counts where
    spaces or the ends of the text enclose it, also within a longer title. Such a text holds all of
    the title's space-separated pieces, so only the texts with its rarest piece are searched for it.
    """
    pages = articles.where(F.col("title") != "").select("title", "text")
    texts = pages.where(F.col("text").isNotNull()).withColumn("id", F.xxhash64("title", "text"))
    pieces = texts.select("id", F.explode(F.array_distinct(F.split("text", " ", -1))).alias("piece"))
    rarest = (pages.select(F.col("title").alias("target")).distinct()
              .select("target", F.explode(F.array_distinct(F.split("target", " ", -1))).alias("piece"))
              .join(pieces.groupBy("piece").agg(F.count("*").alias("n")), "piece", "left")
              .groupBy("target").agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece")))
    searched = pieces.join(rarest, "piece").select("id", "target").distinct()
    spaced = [F.concat(F.lit(" "), F.col(c), F.lit(" ")) for c in ("text", "target")]
    return (texts.join(searched, "id").where((F.col("title") != F.col("target")) & F.contains(*spaced))
            .select("title", "target").distinct())


def page_scores(articles: DataFrame, links: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(title, n_links, n_linked_from, score): every page, scored by the importance of those that link to it.

    A page passes 85% of its score on, in equal parts to the pages it links to, or to all pages if
    it links to none; the rest is spread evenly. What is spread evenly only scales the scores, so
    they are solved without it and then scaled to the sum 1. Passes repeat until what they add is below
    ``tolerance`` of the total.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = links.groupBy("title").agg(F.count("*").alias("n_links"))
    into = links.groupBy(F.col("target").alias("title")).agg(F.count("*").alias("n_linked_from"))
    none = F.lit(0).cast("long")
    pages = materialize(articles.where(F.col("title") != "").select("title").distinct()
                        .join(out, "title", "left").join(into, "title", "left")
                        .select("title", F.coalesce("n_links", none).alias("n_links"),
                                F.coalesce("n_linked_from", none).alias("n_linked_from"),
                                F.monotonically_increasing_id().alias("id")))
    ends = pages.select(F.col("title").alias("target"), F.col("id").alias("to"))
    shares = materialize(links.join(pages, "title").join(ends, "target")
                         .select("id", "to", (DAMPING / F.col("n_links")).alias("share"), "n_linked_from"))
    # The first pass reaches every page that is linked to; only these take part in the others.
    state = materialize(shares.groupBy(F.col("to").alias("id")).agg(F.sum("share").alias("added"))
                        .select("id", (F.col("added") + 1).alias("score"), "added").repartition(parts, "id"))
    # Links and scores stay where they are, by page; a pass only moves what pages receive.
    shares = materialize(shares.where("n_linked_from > 0").select("id", "to", "share").repartition(parts, "id"))
    alone = pages.where("n_linked_from = 0").count()
    while True:
        total = state.agg(F.sum("score").alias("score"), F.sum("added").alias("added")).first()
        whole = alone + (total.score or 0.0)
        if (total.added or 0.0) <= tolerance * whole:
            break
        for _ in range(PASSES):
            passed = (shares.join(state.select("id", "added"), "id").groupBy(F.col("to").alias("id"))
                      .agg(F.sum(F.col("share") * F.col("added")).alias("more")))
            more = F.coalesce("more", F.lit(0.0))
            state = state.join(passed, "id", "left").select("id", (F.col("score") + more).alias("score"), more.alias("added"))
        state = materialize(state)
    return pages.join(state, "id", "left").select(
        "title", "n_links", "n_linked_from", (F.coalesce("score", F.lit(1.0)) / F.lit(whole or 1.0)).alias("score"))
