"""Streams: final results equal the batch result, across batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import words
from quarry.streaming import operators as ops
from quarry.streaming import sinks
from quarry.streaming.sources import read_csv_stream, read_socket_lines, read_text_stream

# Made-up text lines with the odd cases the token rule covers.
FILES = [
    ["The cat  sat", "", "   ", "  lead and trail  "],
    ["the CAT\u0001 sat.", "Σ ΣΑΡΟΣ İ"],
    ["cat cat cat", "the the"],
]


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_running_counts_survive_restart(spark, scratch):
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/counts", f"{scratch}/ckpt"
    write_file(inbox, "a.txt", FILES[0])
    write_file(inbox, "b.txt", FILES[1])

    def run():
        lines = read_text_stream(spark, inbox, max_files_per_trigger=1)
        sinks.await_all(sinks.start_snapshots(ops.running_token_counts(lines), out, ckpt))

    run()
    assert len(os.listdir(f"{out}/tables")) == 1
    write_file(inbox, "c.txt", FILES[2])
    run()
    got = {r.value: r["count"] for r in sinks.latest_snapshot(spark, out).collect()}
    batch = spark.createDataFrame([(line,) for f in FILES for line in f], "value string")
    want = {r.value: r["count"] for r in batch.select(
        F.explode(ops.split_pieces(F.col("value"))).alias("value")).groupBy("value").count().collect()}
    assert got == want
    assert got[""] == 3 + 1 and got["cat"] == 4


def test_top_words_stream_equals_batch(spark, scratch):
    inbox = f"{scratch}/inbox"
    for i, lines in enumerate(FILES):
        write_file(inbox, f"{i}.txt", lines)
    lines = read_text_stream(spark, inbox, max_files_per_trigger=1)
    query = sinks.start_snapshots(ops.running_word_counts(lines), f"{scratch}/top", f"{scratch}/ckpt",
                                  transform=ops.top_k_with_rank)
    sinks.await_all(query)
    got = [tuple(r) for r in sinks.latest_snapshot(spark, f"{scratch}/top").orderBy("rank").collect()]
    batch = spark.createDataFrame([(line,) for f in FILES for line in f], "value string")
    want = [tuple(r) for r in words.top_words(words.word_count(batch), 10).collect()]
    assert got == want


def test_change_log_keeps_latest_state(spark, scratch):
    inbox = f"{scratch}/posts"
    schema = "post_type int, id bigint, parent_id bigint, score bigint, tag string"
    # Made-up posts: an answer before its question, a repeat, an orphan.
    batches = [[(2, 5, 1, -4, None), (2, 6, 1, -1, None)], [(1, 1, None, 3, "Java"), (2, 7, 9, 5, None)],
               [(2, 8, 1, 2, None), (2, 8, 1, 2, None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/part{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(inbox))
    sinks.await_all(sinks.start_change_log(ops.best_answer_state(stream), f"{scratch}/log", f"{scratch}/ck"))
    state = sinks.latest_by_key(spark, f"{scratch}/log", "question_id")
    got = [tuple(r) for r in ops.answered_from_state(state).collect()]
    assert got == [(1, "Java", 2)]


def test_csv_stream_keeps_malformed_records(spark, scratch):
    # Made-up people lines, one of each malformed kind.
    write_file(f"{scratch}/people", "p1.csv", [
        "Ann Lee,41", '"Ka, Lo",41', "Bo,forty", "Cy, 42", "name,age", "", "Di", "Ed,3.5", ",7",
        "Fa,+5,extra", "Gu,-3"])
    stream = read_csv_stream(spark, f"{scratch}/people")
    assert stream.isStreaming
    sinks.await_all(sinks.start_append(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = sorted((r.name or "", r.age if r.age is not None else -999)
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted([("Ann Lee", 41), ("Ka, Lo", 41), ("Bo", -999), ("Cy", -999), ("name", -999),
                          ("Di", -999), ("Ed", -999), ("", 7), ("Fa", 5), ("Gu", -3)])


def test_socket_source_is_declared_without_connecting(spark):
    lines = read_socket_lines(spark, "localhost", 9)
    assert lines.isStreaming
    assert lines.schema.simpleString() == "struct<value:string>"


def test_age_counts_survive_restart(spark, scratch):
    # Made-up people files; the second one arrives after a stop.
    inbox, out, ckpt = f"{scratch}/people", f"{scratch}/ages", f"{scratch}/ck"
    write_file(inbox, "a.csv", ["Ann,30", "Bo,forty", "", "Cy,30"])

    def run():
        people = read_csv_stream(spark, inbox, max_files_per_trigger=1)
        sinks.await_all(sinks.start_snapshots(ops.people_age_counts(people), out, ckpt))

    run()
    write_file(inbox, "b.csv", ["Di,30", "Ed,", '"Fa, G",41'])
    run()
    got = {r.age: r.n for r in sinks.latest_snapshot(spark, out).collect()}
    assert got == {30: 3, None: 2, 41: 1}


def test_term_mentions_stream_with_quarantine(spark, scratch):
    from quarry.sources.tables import Vocabulary
    vocab = Vocabulary.of(["Scala", "Java"])
    good = "<page> <title>T</title><text>Scala and Java</text>  </page>"
    lines = [good, good, "broken line", "<page> <title>U</title><text>Java, not Scala</text>  </page>"]
    folder = f"{scratch}/dump"
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema("line string").parquet(folder)
    parsed = ops.parsed_dump_lines(stream)
    counts = sinks.start_snapshots(ops.running_term_mentions(parsed, vocab), f"{scratch}/c", f"{scratch}/ck1")
    bad = sinks.start_append(ops.quarantined_lines(parsed), f"{scratch}/q", f"{scratch}/ck2")
    sinks.await_all(counts, bad)
    got = {r.term: r.n_articles for r in sinks.latest_snapshot(spark, f"{scratch}/c").collect()}
    assert got == {"Scala": 3, "Java": 2}
    assert [r.line for r in spark.read.parquet(f"{scratch}/q").collect()] == ["broken line"]


def test_stream_without_batches_reads_as_empty(spark, scratch):
    import os
    os.makedirs(f"{scratch}/none", exist_ok=True)
    counts = ops.running_token_counts(read_text_stream(spark, f"{scratch}/none"))
    sinks.await_all(sinks.start_snapshots(counts, f"{scratch}/out", f"{scratch}/ck"))
    assert sinks.latest_snapshot(spark, f"{scratch}/out", counts.schema).count() == 0


def test_best_answer_state_survives_restart(spark, scratch):
    inbox, log, ckpt = f"{scratch}/posts", f"{scratch}/log", f"{scratch}/ck"
    schema = "post_type int, id bigint, parent_id bigint, score bigint, tag string"
    # Made-up posts: the answers come before and after a stop.
    spark.createDataFrame([(2, 5, 1, -4, None), (1, 1, None, 3, "Java")], schema).coalesce(1) \
        .write.parquet(f"{inbox}/part0")

    def run():
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox))
        sinks.await_all(sinks.start_change_log(ops.best_answer_state(stream), log, ckpt))
        state = sinks.latest_by_key(spark, log, "question_id")
        return [tuple(r) for r in ops.answered_from_state(state).collect()]

    assert run() == [(1, "Java", 0)]
    spark.createDataFrame([(2, 6, 1, 7, None), (2, 5, 1, -4, None)], schema).coalesce(1) \
        .write.parquet(f"{inbox}/part1")
    assert run() == [(1, "Java", 7)]


def test_incremental_top_words_equal_batch(spark, scratch):
    inbox = f"{scratch}/inbox"
    # Made-up files that change the leaders from batch to batch.
    batches = [["x x y z", "a b c d e f g h i j"], ["y y y", "k l"], ["z z z z", "a a"]]
    for i, lines in enumerate(batches):
        write_file(inbox, f"{i}.txt", lines)
    lines = read_text_stream(spark, inbox, max_files_per_trigger=1)
    sinks.await_all(sinks.start_top_k(ops.running_word_counts(lines), f"{scratch}/top", f"{scratch}/ck", k=3))
    got = [tuple(r) for r in sinks.latest_snapshot(spark, f"{scratch}/top").orderBy("rank").collect()]
    batch = spark.createDataFrame([(line,) for f in batches for line in f], "value string")
    want = [tuple(r) for r in words.top_words(words.word_count(batch), 3).collect()]
    assert got == want == [("z", 5, 1), ("y", 4, 2), ("a", 3, 3)]


def test_snapshots_replace_each_other(spark, scratch):
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/counts", f"{scratch}/ckpt"
    for i in range(4):
        write_file(inbox, f"{i}.txt", ["word"])

    def run():
        lines = read_text_stream(spark, inbox, max_files_per_trigger=1)
        sinks.await_all(sinks.start_snapshots(ops.running_token_counts(lines), out, ckpt))
        return [tuple(r) for r in sinks.latest_snapshot(spark, out).collect()]

    assert run() == [("word", 4)]
    assert sum(len(os.listdir(f"{out}/tables/{r}")) for r in os.listdir(f"{out}/tables")) == 2
    for i in range(4, 7):
        write_file(inbox, f"{i}.txt", ["word"])
    assert run() == [("word", 7)]
    # A restarted stream leaves alone what the run before it wrote.
    assert [len(os.listdir(f"{out}/tables/{r}")) for r in os.listdir(f"{out}/tables")] == [2, 2]


def test_late_files_correct_earlier_days(spark, scratch):
    import datetime as dt

    from quarry.sources.tables import Vocabulary
    inbox, out, ckpt = f"{scratch}/lines", f"{scratch}/days", f"{scratch}/ck"
    at = lambda day, hour: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    # Made-up lines; the second batch is late by months, the third comes after a stop.
    batches = [[(at(9, 0), "Java Java, Scala"), (at(9, 23), "java")], [(at(5, 1), "Java"), (at(9, 3), "Java  Java")],
               [(at(5, 2), "Scala Java"), (at(5, 1), "Java")]]
    schema = "landed_at timestamp, value string"

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                  .parquet(inbox))
        counts = ops.daily_term_mentions(stream, Vocabulary.of(["Java", "Scala"]))
        sinks.await_all(sinks.start_snapshots(counts, out, ckpt))
        return {(r.day.day, r.term): (r.n_mentions, r.n_lines) for r in sinks.latest_snapshot(spark, out).collect()}

    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/part{i}")
    assert run() == {(9, "Java"): (3, 2), (9, "Scala"): (1, 1), (5, "Java"): (1, 1)}
    spark.createDataFrame(batches[2], schema).coalesce(1).write.parquet(f"{inbox}/part2")
    assert run() == {(9, "Java"): (3, 2), (9, "Scala"): (1, 1), (5, "Java"): (3, 3), (5, "Scala"): (1, 1)}


def test_people_lines_are_csv_records(spark):
    # Made-up people lines, one of each malformed kind.
    want = {"Ann Lee,41": ("Ann Lee", 41), '"Ka, Lo",41': ("Ka, Lo", 41), "Bo,forty": ("Bo", None), "Cy, 42": ("Cy", None),
            "name,age": ("name", None), "Di": ("Di", None), "Ed,3.5": ("Ed", None), ",7": (None, 7), "Fa,+5,extra": ("Fa", 5),
            "Gu,-3": ("Gu", -3), "   ": ("   ", None), "Ha,٤٢": ("Ha", None), "Io,99999999999": ("Io", None), ",": (None, None),
            '"",8': (None, 8)}
    lines = spark.createDataFrame([(i, line) for i, line in enumerate([*want, ""])], "i int, line string")
    assert [tuple(r) for r in ops.parse_people(lines.coalesce(1)).collect()] == list(want.values())
