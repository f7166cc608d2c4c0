"""Readers for the Parquet tables the jobs consume, and the vocabulary lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTINGS_SCHEMA = T.StructType([
    T.StructField("post_type", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("accepted_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("tag", T.StringType()),
])

ARTICLES_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Largest vocabulary held on the driver as literals; bigger lookups would
# have to be joined as tables instead.
MAX_VOCABULARY = 10_000


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters push down to the scan."""
    return spark.read.parquet(table_path(root, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line in column ``value``; a missing path fails."""
    return spark.read.text(path)


@dataclass(frozen=True)
class Vocabulary:
    """An ordered list of search terms with 0-based positions.

    The vocabulary is a small lookup table (checked against
    ``MAX_VOCABULARY``); it is read once and then used as literals inside
    expressions, which avoids joins against it.
    """

    entries: tuple[tuple[int, str], ...]

    @classmethod
    def from_frame(cls, vocab: DataFrame, pos_col: str = "pos", term_col: str = "term",
                   max_terms: int = MAX_VOCABULARY) -> "Vocabulary":
        rows = (vocab.select(F.col(pos_col).cast("int").alias("pos"),
                             F.col(term_col).cast("string").alias("term"))
                .limit(max_terms + 1).collect())
        if len(rows) > max_terms:
            raise ValueError(f"vocabulary has more than {max_terms} terms")
        entries = sorted((r.pos, r.term) for r in rows if r.term is not None and r.pos is not None)
        return cls(tuple(entries))

    @classmethod
    def of(cls, terms: list[str]) -> "Vocabulary":
        return cls(tuple(enumerate(terms)))

    @property
    def terms(self) -> list[str]:
        """Terms in position order (repeats kept)."""
        return [t for _, t in self.entries]

    @property
    def distinct_terms(self) -> list[str]:
        """Each term once, in order of its lowest position."""
        seen: dict[str, int] = {}
        for pos, term in self.entries:
            seen.setdefault(term, pos)
        return list(seen)

    @property
    def lowest_pos(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for pos, term in self.entries:
            out.setdefault(term, pos)
        return out

    def require_search_terms(self) -> "Vocabulary":
        """Reject empty or repeated terms, which would make rankings ambiguous."""
        terms = self.terms
        if any(t == "" for t in terms):
            raise ValueError("empty search term in vocabulary")
        if len(set(terms)) != len(terms):
            raise ValueError("repeated search term in vocabulary")
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as a small DataFrame (pos, term)."""
        return spark.createDataFrame(list(self.entries), "pos int, term string")

    def pos_of(self, term: Column) -> Column:
        """Lowest position of ``term`` (null when not a vocabulary term)."""
        pairs = []
        for term_value, pos in self.lowest_pos.items():
            pairs += [F.lit(term_value), F.lit(pos)]
        if not pairs:
            return F.lit(None).cast("int")
        return F.try_element_at(F.create_map(*pairs), term)

    def term_at(self, pos: Column) -> Column:
        """Term at position ``pos`` (null when no term has it)."""
        pairs = []
        for p, t in self.entries:
            pairs += [F.lit(p), F.lit(t)]
        if not pairs:
            return F.lit(None).cast("string")
        return F.try_element_at(F.create_map(*pairs), pos)


def read_vocabulary(spark: SparkSession, root: str) -> Vocabulary:
    return Vocabulary.from_frame(read_table(spark, root, "vocabulary"))

