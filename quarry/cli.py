"""Command line for the whole jobs, for use with ``spark-submit``.

    spark-submit quarry/cli.py word-count --input hdfs:///inbox --format text --output hdfs:///out/wc
    spark-submit quarry/cli.py rank-terms --dump hdfs:///dump --vocabulary hdfs:///vocab.parquet --output hdfs:///out/rank
    spark-submit quarry/cli.py cluster-postings --lines hdfs:///posts --vocabulary hdfs:///vocab.parquet --output hdfs:///out/clusters
    spark-submit quarry/cli.py stream-word-count --input hdfs:///inbox --output hdfs:///out/counts --checkpoint hdfs:///ckpt/wc

Each command reads its inputs, writes its outputs under ``--output`` and
prints the small final result (top words, ranking, cluster summary). The
stream command runs until stopped (or, with ``--once``, until the files
present have been processed) and can be restarted from its checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.plans import jobs
from quarry.session import build_session
from quarry.sources.tables import Vocabulary
from quarry.streaming import operators as stream_ops
from quarry.streaming.sinks import await_all, latest_snapshot, start_snapshots, trigger_options
from quarry.streaming.sources import read_text_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("word-count", help="count words, write all counts as text, print the top ten")
    wc.add_argument("--input", required=True)
    wc.add_argument("--format", choices=["text", "parquet"], default="text")
    wc.add_argument("--column", default="value", help="text column of a Parquet input")
    wc.add_argument("--output", required=True)
    wc.add_argument("--replace", action="store_true", help="replace earlier output in the folder")

    rk = sub.add_parser("rank-terms", help="parse an article dump and rank vocabulary terms")
    rk.add_argument("--dump", required=True)
    rk.add_argument("--format", choices=["text", "parquet"], default="text")
    rk.add_argument("--vocabulary", required=True, help="Parquet table (pos, term)")
    rk.add_argument("--output", required=True)

    cp = sub.add_parser("cluster-postings", help="parse posting lines and cluster answered questions")
    cp.add_argument("--lines", required=True)
    cp.add_argument("--format", choices=["text", "parquet"], default="text")
    cp.add_argument("--vocabulary", required=True, help="Parquet table (pos, term)")
    cp.add_argument("--output", required=True)
    cp.add_argument("--literal", action="store_true",
                    help="own question scores, unmoving seeds and whole-number shares")

    sw = sub.add_parser("stream-word-count",
                        help="keep running token counts of text files landing in a folder")
    sw.add_argument("--input", required=True, help="folder that text files land in")
    sw.add_argument("--output", required=True, help="the complete counts are written here after every batch")
    sw.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    sw.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    sw.add_argument("--once", action="store_true", help="process what is there now, then stop")
    sw.add_argument("--max-files-per-trigger", type=int, default=None)
    return parser


def run(spark: SparkSession, argv: list[str]) -> list:
    """Run one command; returns the printed result rows."""
    args = _parser().parse_args(argv)
    if args.command == "word-count":
        lines = jobs.read_lines(spark, args.input, args.format, args.column)
        mode = "overwrite" if args.replace else "errorifexists"
        rows = jobs.word_count_job(spark, lines, args.output, mode=mode).collect()
    elif args.command == "rank-terms":
        dump = jobs.read_lines(spark, args.dump, args.format, "line")
        vocab = Vocabulary.from_frame(spark.read.parquet(args.vocabulary))
        ranking, _ = jobs.rank_terms_job(spark, dump, vocab, f"{args.output}/ingest")
        ranking.write.parquet(f"{args.output}/ranking")
        rows = spark.read.parquet(f"{args.output}/ranking").orderBy("rank").collect()
    elif args.command == "stream-word-count":
        lines = read_text_stream(spark, args.input, args.max_files_per_trigger)
        counts = stream_ops.running_token_counts(lines)
        trigger = trigger_options(available_now=True) if args.once else \
            trigger_options(processing_time=args.trigger)
        query = start_snapshots(counts, args.output, args.checkpoint, name="stream_word_count", **trigger)
        await_all(query)
        rows = latest_snapshot(spark, args.output, counts.schema).orderBy(F.desc("count"), "value").limit(10).collect()
    else:
        lines = jobs.read_lines(spark, args.lines, args.format, "line")
        vocab = Vocabulary.from_frame(spark.read.parquet(args.vocabulary))
        result = jobs.cluster_postings_job(spark, lines, vocab, f"{args.output}/ingest",
                                           literal=args.literal)
        result.summary.write.parquet(f"{args.output}/summary")
        rows = spark.read.parquet(f"{args.output}/summary").orderBy("median", "cluster_id").collect()
    for row in rows:
        print(tuple(row))
    return rows


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    _parser().parse_args(argv)  # reject bad arguments before starting Spark
    spark = build_session(app_name="quarry")
    try:
        run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
