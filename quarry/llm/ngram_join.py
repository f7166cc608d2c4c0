"""Exact Jaccard join of documents on word n-grams, in metric space.

Jaccard distance is a metric, so documents can be dealt to the regions of pivots
and compared only there. Unrelated texts are all at distance 1 from each other
and would be near no document pivot; therefore the first pivots are single
n-grams. A document's home is its smallest n-gram (by hash). A partner within
distance 0.2 lacks at most a fifth of its n-grams, so its home is among the first
fifth: those n-grams are the boundary regions the document is copied to, and
every linked pair meets in one.

Documents with the same home are joined first, which ties most near copies
together. After that only regions that hold several such components matter, and
only documents that share as many n-grams with other components as a link implies.
Those that have just a common passage are dropped before their texts are sent.

Inside a region documents are the pivots: each text goes to its nearest pivot and
to every pivot within twice the link distance of that, by the triangle
inequality, and the parts are joined in the same way until they are small.
Regions of more texts than one task should hold are joined in pairs of blocks.

Texts with equal n-grams are represented by one of them. The result is each
document's connected component, so no list of pairs is built. Null and empty
texts have no n-grams and no links; a text with fewer words than an n-gram
counts as one; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.stored import BATCH_LIMIT, read_documents, written
from quarry.llm.word_hash import LOWER, combine, hash_texts, ngrams

WORDS = 5
# Similarity of linked documents, in hundredths.
LINKED = 80
# One further region for so many n-grams.
MORE_REGIONS = 20
# Texts that one task compares at once; larger regions are cut into blocks.
REGION_TEXTS = 2048
LEAF = 256
PIVOTS = 16
# Where a join needs only some texts, Spark drops most others before the shuffle by a Bloom
# filter of the ids. It has 4 MB whatever the number of documents, enough for some 8 million
# needed ones; with many more it lets most texts pass, and only the join drops them. Spark
# makes one only for ids that a condition selects from a stored table.
TEXT_FILTER = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in {
    "enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g",
    "expectedNumItems": "4000000", "numBits": str(4 << 23)}.items()}


def shingle_sets(texts: list[bytes], n: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    for _, words, offsets in hash_texts([t.translate(LOWER) for t in texts]):
        grams = ngrams(words, n)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                yield combine(*[words[i:i + 1] for i in range(a, b)])
            else:
                yield grams[:0]


def _common(sets: list[np.ndarray], others: np.ndarray | None = None) -> np.ndarray:
    """Sizes of the intersections of all sets with all, or with those in ``others``."""
    size = [len(s) for s in sets]
    _, gram, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    useful = df[gram] > 1
    row, gram = row[useful], gram[useful]
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    gram = np.cumsum(np.append(0, np.diff(gram) != 0)) if len(gram) else gram
    picked = np.arange(len(sets)) if others is None else others
    out, step = np.zeros((len(sets), len(picked)), np.float32), 2048
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):  # a slice of the n-grams at a time
        a, b = np.searchsorted(gram, [first, first + step])
        has = np.zeros((len(sets), step), np.float32)
        has[row[a:b], gram[a:b] - first] = 1
        out += has @ has[picked].T
    return out


def link_leaders(sets: list[np.ndarray], linked: int = LINKED) -> np.ndarray:
    """For each set the first one of its connected component."""
    leader = np.arange(len(sets))
    size = np.array([len(s) for s in sets])

    def merge(a: np.ndarray) -> None:
        """Join the components of the sets in ``a``."""
        roots = np.unique(leader[a])
        if len(roots) > 1:
            leader[np.isin(leader, roots)] = roots[0]

    def join(part: np.ndarray) -> None:
        own = [sets[i] for i in part]
        if len(part) > LEAF:
            pivots = np.linspace(0, len(part) - 1, PIVOTS).astype(np.int64)
            common = _common(own, pivots)
            distance = 1 - common / (size[part][:, None] + size[part][pivots][None] - common)
            window = distance.min(axis=1, keepdims=True) + 2 * (1 - linked / 100) + 1e-6
            near = distance <= window
            if near.sum(axis=0).max() < 0.7 * len(part):
                for column in near.T:
                    if column.sum() > 1:
                        join(part[column])
                return
        common = _common(own)
        total = size[part][:, None] + size[part][None]
        link = (100 + linked) * common >= linked * total
        for i in np.flatnonzero(link.sum(axis=1) > 1):
            merge(part[link[i]])

    if len(sets) > 1:
        join(np.arange(len(sets)))
    return leader


def _described(rows: DataFrame, n: int, linked: int) -> DataFrame:
    """Per document: number of n-grams, digest of their set and its regions."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for s in shingle_sets([t or b"" for t in b["text"]], n):
                most_lacking = len(s) - -(-len(s) * linked // 100)
                more = len(s) // MORE_REGIONS
                out.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                            s[:most_lacking + 1 + more].view(np.int64)))
            out = pd.DataFrame(out, columns=["n_shingles", "digest", "regions"])
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    return rows.mapInPandas(run, "doc_id long, n_shingles long, digest binary, regions array<long>")


def _region_links(members: DataFrame, n: int, linked: int) -> DataFrame:
    """(high, low) links that connect the linked texts of each region."""

    def run(region: pd.DataFrame) -> pd.DataFrame:
        region = region.drop_duplicates("doc_id").sort_values("doc_id")
        ids = region["doc_id"].to_numpy()
        leader = link_leaders(list(shingle_sets(region["text"].tolist(), n)), linked)
        tied = np.flatnonzero(leader != np.arange(len(ids)))
        return pd.DataFrame({"high": ids[tied], "low": ids[leader[tied]]})

    return members.groupBy("region", "block").applyInPandas(run, "high long, low long")


def _region_blocks(sized: DataFrame, half: int, place: Callable[[Column, Column], Column]) -> DataFrame:
    """``sized`` rows, which know the ``members`` of their region, once for each ``block``.

    ``place(own block, number of blocks)`` lists the blocks.
    """
    blocks = F.when(F.col("members") <= 2 * half, F.lit(1)).otherwise(F.ceil(F.col("members") / half)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (sized.withColumn("blocks", blocks).withColumn("block", F.explode(place(own, F.col("blocks"))))
            .drop("members", "blocks"))


def _home_links(originals: DataFrame, rows: DataFrame, n: int, linked: int, half: int) -> DataFrame:
    """Links between documents with the same home.

    They tie most near copies together. A large home is cut into blocks, and some of
    its documents go to all of them as pivots that connect the blocks.
    """
    homes = originals.select(F.col("home").alias("region"), "doc_id")
    sizes = homes.groupBy("region").agg(F.count("*").alias("members"))
    shared = written(homes.join(sizes, "region"), "homes").where("members > 1")
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(half // PIVOTS + 1) * F.col("blocks")) == 0
    members = _region_blocks(shared.join(rows, "doc_id"), half, lambda own, blocks: F.when(
        pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own)))
    return _region_links(members, n, linked)


def _contested(members: DataFrame) -> DataFrame:
    """``members`` of regions that hold several components, with the ``size`` of the region."""
    sizes = members.groupBy("region").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("size"))
    return members.join(sizes.where("a < b").select("region", "size"), "region")


def _all_ngrams(rows: DataFrame, n: int) -> DataFrame:
    """(doc_id, component, region) with each n-gram of the texts as a region."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [s.view(np.int64) for s in shingle_sets(b["text"].tolist(), n)]
            yield b[["doc_id", "component"]].assign(regions=sets)

    return (rows.select("doc_id", "component", "text")
            .mapInPandas(run, "doc_id long, component long, regions array<long>")
            .select("doc_id", "component", F.explode("regions").alias("region")))


def _boundary_documents(described: DataFrame, tied: DataFrame, linked: int) -> DataFrame:
    """(doc_id, component, n) of the documents that may still link to another component.

    A partner has at least ``linked`` hundredths as many n-grams, so a document needs
    ``least`` regions in common with other components.
    """
    members = described.join(tied, "doc_id").select("doc_id", "component", F.explode("regions").alias("region"))
    least = 1 + F.floor(F.col("n") * linked / (100 * MORE_REGIONS))
    return written(_contested(members).groupBy("doc_id").agg(F.count("*").alias("shared"))
                   .join(tied, "doc_id"), "boundary_documents").where(F.col("shared") >= least).drop("shared")


def _boundary_regions(near: DataFrame, texts: DataFrame, n: int, linked: int) -> DataFrame:
    """(doc_id, region): where the documents ``near`` other components may link to them.

    They are tested again on all n-grams of their ``texts``, of which a partner holds
    ``linked`` hundredths. The regions are then taken from the rarest n-gram on, as many
    as a partner can lack and one more.
    """
    members = written(_all_ngrams(texts, n), "boundary_ngrams", BATCH_LIMIT)
    shared = (_contested(members).groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("size", "region"))).alias("rarest"))
              .join(near, "doc_id").withColumn("most_lacking", F.size("rarest") - F.ceil(F.col("n") * linked / 100)))
    regions = F.expr("slice(rarest, 1, int(most_lacking + 1)).region")
    return written(shared.where("most_lacking >= 0").select("doc_id", F.explode(regions).alias("region")),
                   "boundary_regions")


def _cells(members: DataFrame, half: int) -> DataFrame:
    """(region, doc_id, block) in which every two documents with a common region meet.

    Regions that overlap make one cell, to which each document goes once. Where a cell
    would be too large for a task, its regions stay apart.
    """
    first = members.groupBy("region").agg(F.min("doc_id").alias("low"))
    cells = connected_components(members.join(first, "region").select(F.col("doc_id").alias("high"), "low"))
    cells = (members.select("doc_id").distinct().join(cells.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("doc_id", F.coalesce("component", "doc_id").alias("cell")))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    cells = written(cells.join(sizes, "cell"), "cells")
    whole = cells.where(F.col("members") <= 2 * half).select(
        F.col("cell").alias("region"), "doc_id", F.lit(-1).alias("block"))
    members = members.join(cells.where(F.col("members") > 2 * half).select("doc_id"), "doc_id")
    # Regions with the same documents are joined once.
    sizes = members.groupBy("region").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
    regions = sizes.where("members > 1").groupBy("members", "x", "y").agg(F.min("region").alias("region"))
    members = members.join(regions.select("region", "members"), "region")
    return whole.unionByName(_region_blocks(members, half, lambda own, blocks: F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))))


def similar_groups(docs: DataFrame, n: int = WORDS, linked: int = LINKED,
                   region_texts: int = REGION_TEXTS) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected by links.

    Two documents link when their sets of word ``n``-grams have a Jaccard
    similarity of ``linked`` hundredths or more. ``component_id`` is the
    smallest doc_id that links reach, the document's own included.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = written(_described(rows, n, linked), "described_documents", BATCH_LIMIT)
    originals = written(described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.min(F.col("regions")[0]).alias("home")), "original_documents")
    half = region_texts // 2
    links = written(_home_links(originals, rows, n, linked, half), "home_links", TEXT_FILTER)
    tied = connected_components(links).withColumnRenamed("node", "doc_id")
    tied = originals.join(tied, "doc_id", "left").select(
        "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    near = _boundary_documents(described, tied, linked)
    texts = written(rows.join(near, "doc_id").select("doc_id", "component", "text"), "boundary_texts", TEXT_FILTER)
    members = _cells(_boundary_regions(near, texts, n, linked), half)
    links = links.union(_region_links(members.join(texts, "doc_id").drop("component"), n, linked))
    components = connected_components(links).select(F.col("node").alias("original"), "component")
    return (described.join(originals.select("digest", F.col("doc_id").alias("original")), "digest", "left")
            .join(components, "original", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "original", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return similar_groups(read_documents(spark, folder))
