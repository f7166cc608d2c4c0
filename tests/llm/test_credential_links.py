"""Secrets and linked credential parts in made-up texts; no value here is a real credential."""

from __future__ import annotations

import hashlib
import re

import pytest

from quarry.llm import credential_links as links

KEY = "AKIA" + "MADEUP0123456789"
TEXTS = [
    "deploy\nhost: db://db.example:5432/main\nuser = svc_report\npwd = 'abcd1'\n\nuser = someone",
    "see https://example.com/page for more",
    f"{KEY} stands alone, secret=token: abcdefg",  # the failing match takes the second word
    'TOKEN = "' + "0f" * 20 + '" and api-key: none, API_KEY:abcdef',
    "password: abc\n\nlogin = somebody",
    "password: abc\n" + "x " * links.REACH + "login = somebody",
    "paſſword = longenough é " + "ab12" * 6,
    None, "", "text " * 300_000 + "login: me_too pin: 1234",
]


def base(text: str) -> list[tuple[int, int, str]]:
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A)
    found = [(*m.span(), "assign") for m in assigned.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda f: (f[0], links.KINDS.index(f[2])))


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, kind string")
    return {r.doc_id: r for r in links.find_credentials(docs.repartition(3)).collect()}


def test_strong_parts_are_found_alone(found):
    for i, text in enumerate(TEXTS):
        assert [(p.start, p.end, p.kind) for p in found[i].alone] == base(text or "")


def test_weak_parts_need_a_complement_in_their_paragraph(found):
    def linked(i):
        return [TEXTS[i][p.start:p.end] for p in found[i].linked]

    assert linked(0) == ["db://db.example:5432/main", "user = svc_report", "pwd = 'abcd1"]
    assert linked(1) == [] and linked(4) == [] and linked(5) == []
    assert linked(2) == ["secret=token"]  # confirmed by the access key id
    assert linked(9) == ["login: me_too", "pin: 1234"]


def test_link_equals_comparing_all_parts(spark):
    import random
    rng = random.Random(4)
    rows = sorted({(rng.randrange(3), rng.randrange(2), rng.randrange(4000), rng.choice(links.KINDS)) for _ in range(90)})
    parts = spark.createDataFrame(rows, "row int, scope int, start long, kind string")
    secret = lambda r: r[3] in links.SECRETS
    want = [r for r in rows if r[3] not in links.STRONG and any(
        r[:2] == o[:2] and secret(r) != secret(o) and abs(r[2] - o[2]) <= 100 for o in rows)]
    assert sorted(map(tuple, links.linked_parts(parts, 100).collect())) == want


def test_query_columns_with_repeated_rows_and_null_ids(spark, scratch):
    docs = [(7, TEXTS[3]), (7, TEXTS[3]), (None, TEXTS[0]), (2 ** 60 + 1, None)]
    spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    got = links.document_secrets(spark, scratch).collect()
    digest = lambda t: hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in base(t or "")).encode()).hexdigest()
    assert sorted((str(r.doc_id), r.base_sha256) for r in got) == sorted((str(i), digest(t)) for i, t in docs)
    assert {(r.n_assign, r.n_access, r.n_hex) for r in got if r.doc_id == 7} == {(2, 0, 1)}
    assert "host:" in next(r.spans for r in got if r.doc_id is None)


def test_empty_table(spark):
    assert links.find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
