"""Shared building blocks: picking one row per key, group flags, rule chains.

These avoid window functions over raw keys on purpose. A window sends every
row of a key to one task, and one property (an industrial campus) can hold a
tenth of all listings. ``groupBy`` with ``min_by`` aggregates partially on the
map side, so a hot key costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import col_

# An ordering term: a column name, or (column, "asc"|"desc"[, "nulls_first"|"nulls_last"]).
OrderTerm = "str | tuple"


def _sort_key(df: DataFrame, terms: Sequence[OrderTerm]) -> Column:
    """A struct whose natural ascending order is the requested total order.

    Descending terms are negated after turning dates and timestamps into
    numbers; descending text is not supported. Null placement is encoded by a
    leading boolean per term.
    """
    types = dict(df.dtypes)
    parts = []
    for i, t in enumerate(terms):
        if isinstance(t, str):
            c, direction, nulls = t, "asc", None
        else:
            c = t[0]
            direction = t[1] if len(t) > 1 else "asc"
            nulls = t[2] if len(t) > 2 else None
        col = col_(c)
        if nulls is None:
            nulls = "nulls_first" if direction == "asc" else "nulls_last"
        null_flag = col.isNull() if nulls == "nulls_last" else col.isNotNull()
        value = _negate(col, types.get(c, "double")) if direction == "desc" else col
        parts.append(null_flag.alias(f"n{i}"))
        parts.append(value.alias(f"v{i}"))
    return F.struct(*parts)


def _negate(col: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        # Microseconds since the epoch from the wall-clock fields, so no
        # session time zone (and no daylight-saving gap) is involved.
        micros = (
            F.unix_date(F.to_date(col)).cast("long") * 86_400_000_000
            + F.hour(col).cast("long") * 3_600_000_000
            + F.minute(col).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
        )
        return -micros
    if dtype.startswith("timestamp"):
        return -F.unix_micros(col)
    if dtype == "date":
        return -F.unix_date(col)
    if dtype == "boolean":
        return -col.cast("int")
    if dtype == "string":
        raise ValueError("descending order on text is not supported")
    return -col.cast("double")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderTerm],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """One row per key: the first row under ``order`` (a total order).

    Implemented as ``groupBy(keys).agg(min_by(struct(columns), sort_key))`` so
    the choice is independent of partitioning and row order, and a hot key is
    reduced on the map side.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    # The row itself breaks any remaining tie, so the pick is deterministic.
    picked = F.min_by(row, F.struct(_sort_key(df, order), row)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def attach(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Compute per-key aggregates and join them back to every row (left join).

    Rows with a null key get null aggregates.
    """
    summary = df.groupBy(*keys).agg(*aggs)
    return df.join(summary, list(keys), "left")


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose test is true; nulls count as passing."""
    expr = F.lit(None).cast("string")
    for name, test in reversed(list(rules)):
        expr = F.when(F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def unpivot_values(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column", value: str = "value", cast: str = "double") -> DataFrame:
    """Long form (ids..., column, value) of the given columns, cast to one type."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols]
    return df.select(*ids, F.explode(F.array(*pairs)).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")
