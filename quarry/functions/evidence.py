"""How strongly counts show that something is more frequent in one place than in another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def occurs_more(n: Column, total: Column, other_n: Column, other_total: Column) -> Column:
    """True when n / total exceeds other_n / other_total, decided without division or overflow."""
    wide = "decimal(19,0)"
    return n.cast(wide) * other_total.cast(wide) > other_n.cast(wide) * total.cast(wide)


def likelihood_ratio(n: Column, total: Column, other_n: Column, other_total: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the table of hits and misses in both places.

    E is what each cell would hold if both places had the same share of hits. The
    measure suits rare words, for which a difference of shares says little.
    """
    n, total, other_n, other_total = (c.cast("double") for c in (n, total, other_n, other_total))
    everything = total + other_total

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * everything / (row * column))).otherwise(F.lit(0.0))

    hits, misses = n + other_n, everything - n - other_n
    return 2 * (cell(n, hits, total) + cell(other_n, hits, other_total)
                + cell(total - n, misses, total) + cell(other_total - other_n, misses, other_total))


def tie_key(score: Column) -> Column:
    """The score to 11 digits, so that rounding in its last bits does not decide an order."""
    return F.format_string("%.10e", score).cast("double")
