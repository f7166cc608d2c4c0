"""Whole jobs and sinks: outputs land where promised, modes behave, bad paths fail."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from quarry.operators import words
from quarry.plans import jobs
from quarry.sources.sinks import read_lines, write_counts_text
from quarry.sources.tables import read_table, read_vocabulary, table_path


def test_counts_text_round_trip_and_modes(spark, scratch):
    # Made-up words holding commas and parentheses.
    counts = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("the,", 5)], "word string, n bigint")
    folder = f"{scratch}/counts"
    write_counts_text(counts, folder)
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["((x),1)", "(a,b,2)", "(the,,5)"]
    with pytest.raises(AnalysisException):
        write_counts_text(counts, folder)
    write_counts_text(counts.limit(1).where("n = 2"), folder, mode="overwrite")
    assert [r.line for r in read_lines(spark, folder).collect()] == ["(a,b,2)"]


def test_word_count_job(spark, tiny, scratch):
    lines = jobs.read_lines(spark, table_path(tiny, "corpus_lines"), "parquet", "value")
    out = f"{scratch}/wc"
    top = jobs.word_count_job(spark, lines, out)
    counts = words.word_count(lines)
    assert [tuple(r) for r in top.collect()] == [tuple(r)[:2] for r in words.top_words(counts, 10).collect()]
    assert read_lines(spark, out).count() == counts.count()
    jobs.word_count_job(spark, lines, out)  # replaces earlier output
    assert read_lines(spark, out).count() == counts.count()


def test_missing_input_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        jobs.read_lines(spark, f"{scratch}/nothing-here", "text")


def test_clustering_job_literal_and_default(spark, tiny, scratch):
    lines = read_table(spark, tiny, "posting_lines").select("line")
    vocab = read_vocabulary(spark, tiny)
    run = jobs.cluster_postings_job(spark, lines, vocab, f"{scratch}/c1")
    summary = run.summary.collect()
    assert [r.median for r in summary] == sorted(r.median for r in summary)
    assert all(0 < r.percent <= 100 for r in summary)
    literal = jobs.cluster_postings_job(spark, lines, vocab, f"{scratch}/c2", literal=True)
    assert literal.result.passes == 1
    assert {r.percent for r in literal.summary.collect()} <= {0.0, 100.0}
    assert run.ingested.quarantine.count() > 0


def test_command_line(spark, tiny, scratch, capsys):
    from quarry import cli
    rows = cli.run(spark, ["word-count", "--input", table_path(tiny, "corpus_lines"), "--format", "parquet",
                           "--output", f"{scratch}/wc"])
    assert len(rows) == 10
    ranking = cli.run(spark, ["rank-terms", "--dump", table_path(tiny, "article_dump"), "--format", "parquet",
                              "--vocabulary", table_path(tiny, "vocabulary"), "--output", f"{scratch}/rank"])
    assert [r["rank"] for r in ranking] == list(range(1, 16))
    summary = cli.run(spark, ["cluster-postings", "--lines", table_path(tiny, "posting_lines"),
                              "--format", "parquet", "--vocabulary", table_path(tiny, "vocabulary"),
                              "--output", f"{scratch}/clusters"])
    assert summary and "(" in capsys.readouterr().out


def test_command_line_stream(spark, scratch):
    import os
    from quarry import cli
    os.makedirs(f"{scratch}/inbox")
    # Made-up text file landing in the inbox.
    with open(f"{scratch}/inbox/a.txt", "w", encoding="utf-8") as handle:
        handle.write("b a  b\n\n")
    args = ["stream-word-count", "--input", f"{scratch}/inbox", "--output", f"{scratch}/out",
            "--checkpoint", f"{scratch}/ck", "--once"]
    rows = cli.run(spark, args)
    assert [tuple(r) for r in rows] == [("", 2), ("b", 2), ("a", 1)]


def test_command_line_options(spark, tiny, scratch):
    from quarry import cli
    wc = ["word-count", "--input", table_path(tiny, "corpus_lines"), "--format", "parquet",
          "--output", f"{scratch}/wc"]
    cli.run(spark, wc)
    with pytest.raises(AnalysisException):
        cli.run(spark, wc)  # the folder exists and --replace was not given
    assert len(cli.run(spark, wc + ["--replace"])) == 10
    literal = cli.run(spark, ["cluster-postings", "--lines", table_path(tiny, "posting_lines"),
                              "--format", "parquet", "--vocabulary", table_path(tiny, "vocabulary"),
                              "--output", f"{scratch}/lit", "--literal"])
    assert {r.percent for r in literal} <= {0.0, 100.0}
