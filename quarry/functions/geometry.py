"""Distance and nearest-centre expressions for two-dimensional points."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Differences of coordinates up to this one have squares whose sum fits 64 bits.
NARROW = 1_000_000_000
WIDE = "decimal(19,0)"


def squared_distance(x: Column, y: Column, cx: Column, cy: Column, exact: bool = True) -> Column:
    """Squared Euclidean distance (no square root).

    With ``exact`` the differences are multiplied as decimals of 38 digits, so integer
    points compare without rounding or overflow; otherwise they are cast to double first.
    """
    kind = WIDE if exact else "double"
    dx = x.cast(kind) - cx.cast(kind)
    dy = y.cast(kind) - cy.cast(kind)
    return dx * dx + dy * dy


def _number(value, kind: str) -> str:
    """A SQL literal for a centre coordinate."""
    if kind == "double":
        value = float(value)
        if not math.isfinite(value):
            raise ValueError(f"centre coordinate is not finite: {value}")
        return f"{value!r}D"
    return f"CAST({int(value)}BD AS {kind})"


def _nearest(x: str, y: str, centres: Sequence[tuple], kind: str) -> str:
    """SQL for the struct (dist, cluster_id) of the closest centre, with numbers of one type."""
    items = ", ".join(f"named_struct('cx', {_number(cx, kind)}, 'cy', {_number(cy, kind)})" for cx, cy in centres)
    px, py = f"CAST(`{x}` AS {kind})", f"CAST(`{y}` AS {kind})"
    return (f"array_min(transform(array({items}), (c, i) -> struct("
            f"({px} - c.cx) * ({px} - c.cx) + ({py} - c.cy) * ({py} - c.cy) AS dist, i AS cluster_id)))")


def nearest_centre(x: str, y: str, centres: Sequence[tuple], exact: bool = True) -> Column:
    """Struct (dist, cluster_id) of the closest of ``centres`` to columns ``x``, ``y``.

    ``centres`` is a short driver-side list of (x, y) pairs; position is the
    cluster id. Ties go to the lowest cluster id because ``array_min``
    compares the structs field by field. The centres enter the plan as one
    constant array, so a new set of centres changes only a literal: no join,
    and no new code to compile on each k-means pass.

    Exact distances of coordinates up to a billion are computed in 64 bits. Points or
    centres beyond that take decimals of 38 digits, which are slower and just as exact.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    if not exact:
        return F.expr(_nearest(x, y, centres, "double"))
    wide = _nearest(x, y, centres, WIDE)
    if any(abs(int(v)) > NARROW for c in centres for v in c):
        return F.expr(f"CAST({wide} AS struct<dist:decimal(38,0),cluster_id:int>)")
    near = f"`{x}` BETWEEN {-NARROW} AND {NARROW} AND `{y}` BETWEEN {-NARROW} AND {NARROW}"
    kind = "struct<dist:decimal(38,0),cluster_id:int>"
    return F.expr(f"CASE WHEN {near} THEN CAST({_nearest(x, y, centres, 'bigint')} AS {kind}) "
                  f"ELSE CAST({wide} AS {kind}) END")


# Relative difference up to which two real-valued distances count as equal.
SAME_DISTANCE = 1e-9


def nearest_within_rounding(x: str, y: str, centres: Sequence[tuple]) -> Column:
    """Id of the closest centre by real-valued distance; nearly equal distances go to the lowest id."""
    items = ", ".join(f"named_struct('cx', {_number(cx, 'double')}, 'cy', {_number(cy, 'double')})" for cx, cy in centres)
    # Arrays of one element give the distances and their minimum a name, so that each is computed once.
    return F.expr(
        f"transform(array(transform(array({items}), c -> pow(`{x}` - c.cx, 2) + pow(`{y}` - c.cy, 2))), "
        f"dists -> transform(array(array_min(dists) * (1 + {SAME_DISTANCE})), limit -> array_min(transform(dists, "
        f"(dist, i) -> CASE WHEN dist <= limit THEN i END)))[0])[0]")
