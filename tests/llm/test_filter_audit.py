"""The filter audit against filters run one by one, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from quarry.llm import filter_audit

# Made-up texts that fail different filters, with copies, an empty and a null text.
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [PROSE, PROSE, PROSE + " #", "run " * 80, "SHOUT " * 80, "SHOUT #", None, "", "\t\n", "a & b", "run " * 80,
         "word " * 400_000]
SCHEMA = "doc_id long, text string, source string, part int, row string, failed string, n_chars long"


def failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text))) if fails)


def test_audit_equals_filters_run_in_every_order(spark, scratch):
    docs = [(i, t, None if i % 3 == 0 else f"s{i % 2}") for i, t in enumerate(TEXTS)]
    docs += [(3, TEXTS[3], "s1"), (None, PROSE, "s1"), (None, PROSE, "")]  # a repeated row and null ids
    spark.createDataFrame([(*d, 1, "x", "y", 0) for d in docs], SCHEMA).repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    labels = {0: (1, 0), 1: (1, 0), 3: (None, 1), 4: (0, 1), 9: (1, None), 99: (1, 1)}
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")

    first: dict[str, int] = {}
    for i, t, _ in docs:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    rows = [(s or "", failures(t or "") + ("E" if i is not None and first[t or ""] < i else ""), labels.get(i, (0, 0)))
            for i, t, s in docs]
    want = {}
    for part in {r[0] for r in rows}:
        own, removed = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                removed[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == f for r in own),
                    sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(removed[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost,
                                              r.shapley]
           for r in filter_audit.document_filter_audit(spark, scratch).collect()}
    assert got == want


def test_audit_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "row long, part string, good int")
    ids = spark.createDataFrame([], "row long")
    assert filter_audit.audit(rows, {"A": ids, "B": ids}, ("good",)).count() == 0
