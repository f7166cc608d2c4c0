"""Small worked examples with full expected results, written for these tests."""

from __future__ import annotations

from quarry.functions.numbers import strict_long
from quarry.operators import mentions
from quarry.sources.tables import Vocabulary
from quarry.streaming.sources import read_table_stream


def test_index_lists_each_article_of_a_term(spark):
    df = spark.createDataFrame(
        [("ships", "C++ steers PHP"), ("trains", "PHP\tRuby"), ("trams", "C++ C++")], "title string, text string")
    index = mentions.inverted_index(df, Vocabulary.of(["Ruby", "PHP", "C++"]))
    # A tab does not separate tokens.
    assert sorted((r.term, r.title) for r in index.collect()) == [("C++", "ships"), ("C++", "trams"), ("PHP", "ships")]


def test_numbers_with_line_ends_are_not_integers(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-7",), ("",), ("\u0664",)], "v string")
    assert [r.n for r in df.select(strict_long(df.v).alias("n")).collect()] == [12, None, None, -7, None, None]


def test_table_streams_read_one_file_and_many(spark, scratch):
    rows = spark.range(90).selectExpr("id", "cast(id as string) AS value")
    for parts in (1, 5):
        root = f"{scratch}/{parts}"
        rows.repartition(parts).write.parquet(f"{root}/lines.parquet")
        query = (read_table_stream(spark, root, "lines").writeStream.format("memory").queryName(f"lines_{parts}")
                 .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"lines_{parts}").count() == 90
