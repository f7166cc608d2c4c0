"""Dump parsers: every line is either a typed row or a quarantined raw line."""

from __future__ import annotations

from quarry.sources.dumps import (
    ingest_articles,
    ingest_postings,
    parse_article_lines,
    parse_posting_lines,
)

# Made-up raw posting lines: valid ones first, then one of each invalid kind.
VALID = [
    "1,10,,,5,Java",
    "1,11,12,,0,",
    "2,12,,11,-3",
    "2,13,,11,+4,",
    "1,14,,,2,C#,.NET",
    "1,15,,,1,\"Py",
    "2,16,,11,7\r",
]
INVALID = [
    "", "post_type,id,accepted_id,parent_id,score,tag", "1,17,,,12a,Java", "1,18,,, 7,Java",
    "1,19,,,1.5,Java", "1,20,,,−2,Java", "1,21,", " 1,22,,,3,Java", "1;23;;;3;Java",
    "1,99999999999999999999,,,3,Java", "3000000000,24,,,1,", "2,25,x,11,1,", "1,26,,,,Java",
]


def test_posting_lines(spark):
    lines = spark.createDataFrame([(line,) for line in VALID + INVALID], "line string")
    parsed = {r.line: r for r in parse_posting_lines(lines).collect()}
    for line in VALID:
        assert parsed[line].reason is None, line
    for line in INVALID:
        assert parsed[line].reason is not None, line
    assert parsed["1,14,,,2,C#,.NET"].tag == "C#"
    assert parsed["1,11,12,,0,"].tag is None and parsed["1,11,12,,0,"].accepted_id == 12
    assert parsed["2,13,,11,+4,"].score == 4
    assert parsed["2,16,,11,7\r"].score == 7
    assert parsed["1,15,,,1,\"Py"].tag == "\"Py"


def test_ingest_postings_writes_both_outputs(spark, scratch):
    lines = spark.createDataFrame([(line,) for line in VALID + INVALID], "line string")
    out = ingest_postings(spark, lines, f"{scratch}/postings")
    assert out.rows.count() == len(VALID)
    quarantine = out.quarantine.collect()
    assert sorted(r.line for r in quarantine) == sorted(INVALID)
    assert all(r.reason for r in quarantine)


def dump_line(title, text):
    return "<page> <title>" + title + "</title><text>" + text + "</text>  </page>"


def test_article_dump_lines(spark, scratch):
    # Made-up dump lines, including deliberately broken ones.
    good = [dump_line("Scala", "Scala is  fun\tok"), dump_line("", "empty title"),
            dump_line("T", "has </title><text> twice"), dump_line("Amp", "a &amp; b"),
            dump_line("Short", "")]
    bad = ["", "<page> <title>no delimiter here</text>  </page>", "<page> <title>X</title><text>",
           "<p></title><text>too early and long enough to pass the length check"]
    lines = spark.createDataFrame([(line,) for line in good + bad], "line string")
    parsed = parse_article_lines(lines).collect()
    ok = {(r.title, r.text) for r in parsed if r.reason is None}
    assert ok == {("Scala", "Scala is  fun\tok"), ("", "empty title"),
                  ("T", "has </title><text> twice"), ("Amp", "a &amp; b"), ("Short", "")}
    assert sum(r.reason is not None for r in parsed) == len(bad)
    out = ingest_articles(spark, lines, f"{scratch}/articles")
    assert out.rows.count() + out.quarantine.count() == len(good) + len(bad)


def test_empty_inputs_give_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "line string")
    out = ingest_postings(spark, empty, f"{scratch}/p")
    assert out.rows.count() == 0 and out.quarantine.count() == 0
    assert out.rows.columns == ["post_type", "id", "accepted_id", "parent_id", "score", "tag"]
    arts = ingest_articles(spark, empty, f"{scratch}/a")
    assert arts.rows.count() == 0
