"""Shared column expressions.

``latest`` is the top-one-per-key rule used by every silver table: a
``row_number`` window filtered to 1, which Spark executes as a partial top-1
in every input partition before the shuffle, so a key holding a large share
of the rows (all shots without an id, for example) is cut down on every
executor instead of being sorted whole in one task.  Ties are broken by the
whole row, so the pick is deterministic.  ``row_number_within`` numbers every
row of a key (no limit) without sending a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """lower(trim(x)); trim removes spaces only, as in SQL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero on doubles.

    ``sign(x) * floor(abs(x) * 10^d + 0.5 + 1e-9) / 10^d``; the small epsilon
    makes decimal ties such as 0.285 round up even though their binary value
    lies just below the tie, and the same formula is used by the SQL checks.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    x = c.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5) + F.lit(1e-9)) / F.lit(scale) + F.lit(0.0)


def round_half_up_sql(expr: str, digits: int) -> str:
    """:func:`round_half_up` as SQL text, for plans built from expressions."""
    scale = repr(float(10 ** digits))
    x = f"CAST(({expr}) AS DOUBLE)"
    return f"(signum({x}) * floor(abs({x}) * {scale} + 0.5 + 1e-9) / {scale} + 0.0)"


def safe_div_sql(num: str, den: str) -> str:
    """num / den as SQL text, NULL when den is 0 or NULL."""
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END)"


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


def latest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (NULLs last).

    ``order`` is a list of ``(column, "asc" | "desc")``.  NULL keys form one
    group.  Remaining ties are broken by the whole row, so the pick is the
    same on every run and on every retry of a lost task.

    Written as ``row_number() == 1``, which Spark plans as a partial
    per-partition top-1 before the shuffle and a final one after it: a key
    holding a large share of the rows reaches the shuffle as at most one row
    per input partition.
    """
    key_names = []
    extra = {}
    for i, k in enumerate(keys):
        if isinstance(k, str):
            key_names.append(k)
        else:
            extra[f"_latest_k{i}"] = k
            key_names.append(f"_latest_k{i}")
    window = f"row_number() OVER {_newest_first(df, key_names, order)}"
    keyed = df.withColumns(extra) if extra else df
    return (
        keyed.withColumn("_latest_rn", F.expr(window))
        .filter(F.col("_latest_rn") == 1)
        .drop("_latest_rn", *extra.keys())
    )


def _newest_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> str:
    """The window of :func:`latest`, as SQL text: building the plan costs a single call into the JVM however wide the table is."""
    ordered = [c for c, _ in order]
    spec = [f"{quote(c)} {'DESC' if d == 'desc' else 'ASC'} NULLS LAST" for c, d in order]
    spec += [f"{quote(f.name)} ASC NULLS FIRST" for f in df.schema.fields if f.name not in ordered and _orderable(f.dataType)]
    return f"(PARTITION BY {', '.join(quote(k) for k in keys)} ORDER BY {', '.join(spec)})"


def latest_by_id(df: DataFrame, ids: Sequence[str], order: Sequence[tuple[str, str]]) -> list[DataFrame]:
    """The rows of :func:`latest` for a large table keyed by ids, in two parts: all ids known, and some missing.

    An id has few versions, so its rows go straight to the shuffle: sorting them
    before it would spill most of a large table to save a few rows.  Only rows
    with a missing (NULL or empty) id, of which there may be any number, are cut
    down first.  The first part lies by the first id, in order, so a join on that
    id moves none of its rows again.
    """
    known = F.coalesce(F.expr(" AND ".join(f"{quote(i)} <> ''" for i in ids)), F.lit(False))
    newest = f"lag(false, 1, true) OVER {_newest_first(df, ids, order)}"
    first = df.filter(known).repartition(ids[0]).withColumn("_newest", F.expr(newest)).filter("_newest").drop("_newest")
    return [first, latest(df.filter(~known), ids, order)]


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _orderable(dtype) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType

    return not isinstance(dtype, (ArrayType, MapType, StructType))


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def row_number_within(df: DataFrame, keys: Sequence[str | Column], day: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each key by ``day``, newest first, then by ``order``.

    Rows are counted per key and day; running totals over these counts give
    each day its first number, and a window numbers the rows within one day.
    So a key that holds a large share of the table is spread over its days.
    Remaining ties are broken by the whole row, so the numbering is stable.
    """
    from pyspark.sql import Window

    names = [f"_key{i}" for i in range(len(keys))]
    keyed = df.withColumns({n: (F.col(k) if isinstance(k, str) else k) for n, k in zip(names, keys)}).withColumn("_day", F.col(day))
    counts = keyed.groupBy(*names, "_day").agg(F.count(F.lit(1)).alias("_rows"))
    newer = Window.partitionBy(*names).orderBy(F.col("_day").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(newer), F.lit(0)))
    ties = [F.col(c).asc_nulls_first() for c in df.columns if _orderable(df.schema[c].dataType)]
    within = F.row_number().over(Window.partitionBy(*names, "_day").orderBy(*order, *ties))
    a, b = keyed.withColumn("_within", within).alias("a"), before.alias("b")
    same = F.expr(" and ".join(f"a.{n} <=> b.{n}" for n in [*names, "_day"]))
    return a.join(b, same).select(*[F.col(f"a.{c}") for c in df.columns], (F.col("_within") + F.col("_before")).cast("bigint").alias(name))
