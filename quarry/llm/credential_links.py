"""Secrets in texts, found alone or through the parts of a credential that stand together.

A credential has an identifier or an endpoint, and a secret. Some parts give
themselves away (an assigned token, an access key id, a long hex string). Others, such
as a host, a user name or a short password, are reported only when a complementary
part stands in the same paragraph and near by. That link is an interval join: parts
are grouped into cells of ``reach`` characters, and a weak part looks for the first and
last complementary start in its own cell and the two beside it. This decides the
link exactly, without forming pairs.

Texts are read whole, of any length; null texts count as empty; rows are told apart by
a stored number, so null and repeated ids are kept apart; equal texts give equal spans;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written

# Characters between the starts of two parts of one credential, at most.
REACH = 400
VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = re.compile(rf"(password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
USER = re.compile(rf"(?<![a-z])(user(name|_?id)?|login|account|client_?id){VALUE}([\w.@+-]{{3,}})", re.I | re.A)
USER_WORDS = ("user", "login", "account", "client")
PHRASE = re.compile(rf"(?<![a-z])(pwd|pass(phrase|code)?|pin|private_?key|credentials?){VALUE}([^\s\"']{{4,}})", re.I | re.A)
PHRASE_WORDS = ("pwd", "pass", "pin", "private", "credential")
HOST = re.compile(r"""(?<![a-z0-9])[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{32,}")
PARAGRAPH = re.compile(r"\n[ \t\r]*\n")

# Kinds in the order in which parts with one start are listed. The first three stand alone.
KINDS = ("assign", "access", "hex", "short", "phrase", "random", "user", "host")
STRONG = KINDS[:3]
SECRETS = ("assign", "hex", "short", "phrase", "random")
PART = "struct<start:long,kind_no:int,end:long,kind:string,scope:int>"
PARTS = pa.list_(pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("end", pa.int64()), ("kind", pa.string()),
                            ("scope", pa.int32())]))


def credential_parts(text: str) -> list[tuple[int, int, int, str, int]]:
    """(start, place in KINDS, end, kind, paragraph) of every possible part of a credential, by start."""
    found: list[tuple[int, int, str]] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGNED_WORDS):
        found += [(m.start(), m.end(), "assign" if len(m[2]) >= 6 else "short") for m in ASSIGNED.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    strong = sorted(f[:2] for f in found)
    weak = [(*m.span(), "random") for m in RANDOM.finditer(text)]
    if any(w in lower for w in USER_WORDS):
        weak += [(*m.span(), "user") for m in USER.finditer(text)]
    if any(w in lower for w in PHRASE_WORDS):
        weak += [(*m.span(), "phrase") for m in PHRASE.finditer(text)]
    if "://" in text:
        weak += [(*m.span(), "host") for m in HOST.finditer(text)]
    if weak and strong:  # what a strong part covers is no part of its own
        starts = np.array([s for s, _ in strong])
        ends = np.maximum.accumulate([e for _, e in strong])
        before = np.searchsorted(starts, [e for _, e, _ in weak]) - 1
        weak = [w for w, k in zip(weak, before) if k < 0 or ends[k] <= w[0]]
    found += weak
    if not found:
        return []
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    scope = np.searchsorted(breaks, [s for s, _, _ in found])
    return sorted((s, KINDS.index(k), e, k, int(p)) for (s, e, k), p in zip(found, scope))


def find_parts(docs: DataFrame) -> DataFrame:
    """(row, doc_id, parts) for every row, written to the shared folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in PARTS.value_type]
        for b in batches:
            parts = [[dict(zip(names, p)) for p in credential_parts(t.as_py() or "")] for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["row"], b["doc_id"], pa.array(parts, PARTS)], ["row", "doc_id", "parts"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return written(rows.mapInArrow(run, f"row long, doc_id long, parts array<{PART}>"), "credential_parts")


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The weak rows of (row, scope, start, kind, ...) that have a complementary part near by."""
    keyed = (parts.withColumn("secret", F.col("kind").isin(*SECRETS))
             .withColumn("cell", F.floor(F.col("start") / reach)))
    cells = (keyed.groupBy("row", "scope", "cell", (~F.col("secret")).alias("secret"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last"))
             .withColumn("cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))))
    weak, near = keyed.where(~F.col("kind").isin(*STRONG)).alias("weak"), cells.alias("near")
    same = [F.col(f"weak.{c}") == F.col(f"near.{c}") for c in ("row", "scope", "cell", "secret")]
    within = (F.col("first") <= F.col("weak.start") + reach) & (F.col("last") >= F.col("weak.start") - reach)
    return weak.join(near, [*same, within], "left_semi").select(parts.columns)


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, alone, linked): the strong parts of each row, and the weak ones that others confirm."""
    found = find_parts(docs)
    parts = found.select("row", F.explode("parts").alias("part")).select("row", "part.*")
    linked = linked_parts(parts, reach).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind_no", "end", "kind", "scope")).alias("linked"))
    none = F.array().cast(f"array<{PART}>")
    return found.join(linked, "row", "left").select(
        "doc_id", F.filter("parts", lambda p: p["kind"].isin(*STRONG)).alias("alone"),
        F.array_sort(F.coalesce("linked", none)).alias("linked"))


def _listed(parts: Column) -> Column:
    """kind:start:end of each part, joined by commas."""
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets and credential parts of every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("alone", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_credentials(read_documents(spark, folder)).select(
        "doc_id", *[count(k) for k in STRONG], F.sha2(_listed(F.col("alone")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("alone", "linked"))).alias("spans"))
