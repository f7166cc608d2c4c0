"""Line-first quality cleaning with DataFrame functions only.

Every line is judged by punctuation, navigation and boilerplate rules, failing
lines are removed, and a document that loses too much of its text is rejected.
Repetition measures of the whole document are computed beside it.

All work is inside one row: no shuffle, no Python. Null and empty texts have no
words and are rejected; equal rows get equal results; columns other than the
id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
POSITION_BITS = 31

# Words of site furniture; a short line holding one of them is not prose.
BOILERPLATE = (
    r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|all rights reserved|"
    r"enable javascript|sign in|log in|sign up|subscribe now|click here|read more|"
    r"lorem ipsum|skip to content|back to top)\b")
NAVIGATION = r"([|»›•·][^|»›•·]{0,40}){3,}"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _line_fails(line: Column, max_punctuation: float, boilerplate_chars: int) -> Column:
    punctuation = F.length(line) - F.length(F.regexp_replace(line, r"\p{Punct}+", ""))
    return ((punctuation > F.length(line) * F.lit(max_punctuation))
            | line.rlike(NAVIGATION)
            | ((F.length(line) <= boilerplate_chars) & line.rlike(BOILERPLATE)))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 5-word window that occurs twice or more.

    Windows are sorted by a 33-bit hash packed with their position, which
    finds candidates; the candidates' own words then decide.
    """
    mask = (1 << POSITION_BITS) - 1
    w = F.col("words")
    window_hash = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    starts = F.when(F.size(w) >= WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW))
    df = df.withColumn("packed", F.sort_array(F.transform(
        starts, lambda i: F.shiftleft(window_hash(i), POSITION_BITS).bitwiseOR(i.cast("long")))))
    key = lambda x: F.shiftright(x, POSITION_BITS)
    p = F.col("packed")
    df = df.withColumn("candidates", F.filter(p, lambda x, i: (
        F.coalesce(key(x) == key(F.get(p, i + 1)), F.lit(False))
        | F.coalesce((i > 0) & (key(x) == key(F.get(p, i - 1))), F.lit(False)))))
    df = df.withColumn("windows", F.array_sort(F.transform("candidates", lambda x: F.struct(
        F.array_join(F.slice(w, x.bitwiseAND(F.lit(mask)).cast("int") + 1, WINDOW), " ").alias("text"),
        x.bitwiseAND(F.lit(mask)).alias("at")))))
    v = F.col("windows")
    text = lambda i: F.get(v, i)["text"]
    repeated = F.sort_array(F.transform(F.filter(v, lambda x, i: (
        F.coalesce(x["text"] == text(i + 1), F.lit(False))
        | F.coalesce((i > 0) & (x["text"] == text(i - 1)), F.lit(False)))), lambda x: x["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(WINDOW).cast("long"), x - a["last"])).alias("n"),
                              x.alias("last")),
        lambda a: a["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_punctuation: float = 0.15, boilerplate_chars: int = 200,
                max_lost: float = 0.3, min_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """One row per document: counts, the cleaned text and whether the document is kept.

    A line fails when punctuation makes up more than ``max_punctuation`` of
    it, when it is a row of menu entries, or when it is short and holds site
    boilerplate. Columns: id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost (share of characters in removed
    lines) and clean_text.
    """
    df = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.withColumns({
        "words": _words(F.col("text")),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))})
    df = df.withColumn("good_lines", F.filter(
        "lines", lambda x: ~_line_fails(x, max_punctuation, boilerplate_chars)))
    df = _with_repeated_words(df)
    n = F.size("words").cast("long")
    chars = lambda c: F.length(F.array_join(c, ""))
    df = df.select(
        F.col(id_col), n.alias("n_words"), chars("words").cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.coalesce(1 - chars("good_lines") / F.nullif(chars("lines"), F.lit(0)), F.lit(1.0)).alias("lost"),
        F.array_join("good_lines", "\n").alias("clean_text"))
    share = round(100 * max_repeated)
    df = df.withColumn("base_failed", (F.col("n_words") < min_words)
                       | (100 * F.col("n_repeat_words") > share * F.col("n_words")))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first quality verdict for every document."""
    return clean_lines(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")
