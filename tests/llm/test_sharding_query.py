"""The sharding query against plain Python, on a small table with repeated and missing values."""

from __future__ import annotations

import zlib
from collections import defaultdict

from quarry.llm import virtual_slots


def test_documents_fill_shards_evenly_and_without_gaps(spark, scratch):
    texts = [None, "", "é", "x" * 3000] + [f"text {i} " * (i % 40 + 1) for i in range(3000)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    (spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS shard", "1 AS size")
     .repartition(3).write.parquet(f"{scratch}/documents.parquet"))
    got = virtual_slots.shard_documents(spark, scratch, 6).collect()
    data = [(i, (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=lambda r: (r[0] is None, r[0] or 0)) == sorted(
        ((i, len(t) + 8, zlib.crc32(t)) for i, t in data), key=lambda r: (r[0] is None, r[0] or 0))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
