"""Column expressions for splitting, normalising and matching text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a word: U+0000 through U+0020
# (control characters and the space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

SPACE = " "

# Stop words dropped by the default word count.
DEFAULT_STOP_WORDS = ("the",)

# Separators and stop words of the extended word count: space plus five
# punctuation marks, and seven common English function words.
EXTENDED_SEPARATORS = " #%?!."
EXTENDED_STOP_WORDS = ("the", "a", "an", "of", "and", "to", "in")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separator_class(separators: str) -> str:
    """A Java regex character class matching any one of ``separators``.

    Each character is written as ``\\x{hex}`` so no character is ever read as
    regex syntax.
    """
    if not separators:
        raise ValueError("at least one separator character is needed")
    unique = sorted(set(separators))
    return "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in unique) + "]"


def split_pieces(line: Column | str, separators: str = SPACE) -> Column:
    """Array of pieces of a line cut at any separator character.

    An empty line gives one empty piece; a line made only of separators gives
    none; otherwise trailing separators are removed and the line is cut at
    every separator, keeping leading and inner empty pieces. A null line gives
    null (no pieces).
    """
    line = _col(line)
    if separators == SPACE:
        trimmed = F.rtrim(line)
        cut = F.split(trimmed, SPACE, -1)
    else:
        cls = separator_class(separators)
        trimmed = F.regexp_replace(line, cls + "+\\z", "")
        cut = F.split(trimmed, cls, -1)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(cut))


def normalize_word(piece: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, then lower-case.

    Lower-casing is Unicode default full case mapping (final sigma, dotted
    capital I), with no Unicode normalisation.
    """
    return F.lower(F.btrim(_col(piece), F.lit(CONTROL_AND_SPACE)))


def normalized_stop_words(stop_words: Iterable[str]) -> list[str]:
    """Stop words normalised exactly like words, so 'The ' matches 'the'."""
    out = []
    for word in stop_words:
        stripped = word.strip(CONTROL_AND_SPACE)
        out.append(stripped.lower())
    return sorted(set(out))


def space_tokens(text: Column | str) -> Column:
    """Pieces of a text cut at every U+0020 space (tabs and newlines do not cut)."""
    return F.split(_col(text), SPACE, -1)


def has_token(text: Column | str, term: str) -> Column:
    """True when a piece of ``text`` cut at single spaces equals ``term``.

    The term is matched literally and case-sensitively; a null text gives
    false.
    """
    return F.coalesce(F.array_contains(space_tokens(text), F.lit(term)), F.lit(False))


def terms_mentioned(text: Column | str, terms: list[str]) -> Column:
    """Distinct terms of ``terms`` that occur as space-delimited pieces of text.

    One split per text; null text gives an empty array.
    """
    vocab = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
    return F.coalesce(F.array_intersect(space_tokens(text), vocab),
                      F.array().cast("array<string>"))


# SQL body of the mention test registered by ``register_has_token``. The
# string search is equivalent to splitting at spaces when the term holds no
# space and is not empty; other terms take the split form.
HAS_TOKEN_SQL_BODY = (
    "coalesce(CASE WHEN term = '' OR instr(term, ' ') > 0 "
    "THEN array_contains(split(text, ' ', -1), term) "
    "ELSE text = term OR startswith(text, term || ' ') "
    "OR endswith(text, ' ' || term) OR contains(text, ' ' || term || ' ') END, false)"
)


def register_has_token(spark, name: str = "has_token") -> str:
    """Register the mention test as a temporary SQL function ``name(text, term)``.

    It is a SQL function, so Catalyst inlines it and no Python worker runs.
    """
    if not name.isidentifier():
        raise ValueError(f"not a valid function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, term STRING) "
        f"RETURNS BOOLEAN RETURN {HAS_TOKEN_SQL_BODY}"
    )
    return name
