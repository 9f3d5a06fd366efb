"""Data-quality checks and monitoring.

The declarative checks return violations, so an empty result means pass.
Each table is scanned once per check kind with a single aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchline.defaults import MIN_MINUTES
from touchline.functions.common import round_half_up


def _union_all(parts: list[DataFrame], schema: StructType, spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


NULL_REPORT = "table_name string, column_name string, null_count bigint, blank_count bigint"


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Aggregates that count a table's rows, and the NULLs and blanks of some columns; also for ``DataFrame.observe``."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        counts += [F.count_if(F.col(c).isNull()).alias(f"null_{c}"), F.count_if(F.trim(F.col(c).cast("string")) == "").alias(f"blank_{c}")]
    return counts


def null_violations(counts: Mapping[str, Mapping[str, int]], declarations: Sequence[tuple[str, Sequence[str]]], count_blanks: bool = False) -> list[tuple]:
    """Rows of :data:`NULL_REPORT` for declared columns that hold NULLs, from each table's :func:`null_counts`."""
    found = [(t, c, counts[t][f"null_{c}"], counts[t][f"blank_{c}"] if count_blanks else 0) for t, columns in declarations for c in columns]
    return [row for row in found if row[2] or row[3]]


def check_not_null(tables: Mapping[str, DataFrame], declarations: Sequence[tuple[str, Sequence[str]]], count_blanks: bool = False) -> DataFrame:
    """Declared not-null columns holding NULLs (and, optionally, blanks), each table read once."""
    counts = {table: tables[table].agg(*null_counts(columns)).first().asDict() for table, columns in declarations}
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(null_violations(counts, declarations, count_blanks), NULL_REPORT)


def check_unique(tables: Mapping[str, DataFrame], declarations: Sequence[tuple[str, str]]) -> DataFrame:
    """Non-NULL values that occur more than once in declared unique columns."""
    parts = []
    spark = None
    for table, col in declarations:
        df = tables[table]
        spark = df.sparkSession
        parts.append(
            df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                         StructField("value", StringType()), StructField("occurrences", LongType())])
    return _union_all(parts, schema, spark)


def check_grain(tables: Mapping[str, DataFrame], declarations: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Key tuples that repeat; NULLs group together and print as empty fields."""
    parts = []
    spark = None
    for table, cols in declarations:
        df = tables[table]
        spark = df.sparkSession
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(
            df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), key.alias("key_text"), "occurrences")
        )
    schema = StructType([StructField("table_name", StringType()), StructField("key_text", StringType()),
                         StructField("occurrences", LongType())])
    return _union_all(parts, schema, spark)


def check_accepted_values(tables: Mapping[str, DataFrame], declarations: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Non-NULL values outside a declared list, with counts.

    The accepted values are a Python list or a one-column DataFrame (for lists
    that come from a lookup table), compared exactly.
    """
    parts = []
    spark = None
    for table, col, accepted in declarations:
        df = tables[table]
        spark = df.sparkSession
        vals = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value"))
        if isinstance(accepted, DataFrame):
            ok = accepted.select(F.col(accepted.columns[0]).cast("string").alias("_ok")).distinct()
            bad = vals.join(ok, vals["value"] == ok["_ok"], "left_anti")
        else:
            bad = vals.filter(~F.col("value").isin(list(accepted)))
        parts.append(
            bad.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                         StructField("value", StringType()), StructField("occurrences", LongType())])
    return _union_all(parts, schema, spark)


def linked_share(scouting: DataFrame, min_minutes: int = MIN_MINUTES, min_rows: int = 20) -> DataFrame:
    """Per league: rows with enough minutes and the share linked to a valuation."""
    return (
        scouting.filter(F.col("total_minutes") >= min_minutes)
        .groupBy("league_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("tm_player_id").isNotNull()).alias("_linked"))
        .filter(F.col("rows") >= min_rows)
        .withColumn("linked_pct", round_half_up(F.col("_linked") * F.lit(100.0) / F.col("rows"), 1))
        .drop("_linked")
    )


def match_rate_regressions(scouting: DataFrame, baseline: DataFrame, min_minutes: int = MIN_MINUTES, tolerance: float = 5.0) -> DataFrame:
    """Leagues whose linked share fell more than ``tolerance`` points, to one decimal, below baseline."""
    rates = linked_share(scouting, min_minutes)
    b = baseline.select(F.col("league_name").alias("_b_league"), "baseline_pct")
    j = rates.join(b, rates["league_name"] == b["_b_league"])
    drop = round_half_up(F.col("baseline_pct") - F.col("linked_pct"), 1)
    return (
        j.filter(drop > tolerance)
        .select("league_name", "rows", "linked_pct", "baseline_pct", drop.alias("drop"))
        .orderBy(F.col("drop").desc(), "league_name")
    )


def stale_tables(specs: Sequence[tuple[str, DataFrame, str]], as_of: str, max_age_days: int = 100) -> DataFrame:
    """Per (table, date column): newest date, age in days and whether stale."""
    parts = [
        df.agg(F.max(col).cast("date").alias("newest_date")).select(F.lit(name).alias("table_name"), "newest_date")
        for name, df, col in specs
    ]
    newest = reduce(lambda a, b: a.unionByName(b), parts)
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("newest_date")).cast("bigint")
    return newest.select(
        "table_name", "newest_date", age.alias("age_days"),
        (F.col("newest_date").isNull() | (age > max_age_days)).alias("stale"),
    )


STATLESS_COLUMNS = ["minutes_played", "total_passes", "touches", "rating"]


def has_stats(c_list=STATLESS_COLUMNS):
    cond = None
    for c in c_list:
        cond = F.col(c).isNotNull() if cond is None else (cond | F.col(c).isNotNull())
    return cond


def drop_statless_matches(lineups: DataFrame) -> DataFrame:
    """Keep every row of a fetched match (match_id, ingested_at) if any of its
    rows has minutes, passes, touches or a rating; otherwise drop them all."""
    keep = (
        lineups.groupBy(F.col("match_id").alias("_k_match"), F.col("ingested_at").alias("_k_at"))
        .agg(F.bool_or(has_stats()).alias("_keep"))
        .filter("_keep")
    )
    cond = lineups["match_id"].eqNullSafe(keep["_k_match"]) & lineups["ingested_at"].eqNullSafe(keep["_k_at"])
    return lineups.join(keep, cond, "left_semi")


def ingest_summary(matches: DataFrame, lineups: DataFrame, shots: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Per ingest run (one ``ingested_at``): rows per table and player rows that
    the statless-match rule drops."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("ingested_at").agg(F.count(F.lit(1)).alias(name))

    grp = lineups.groupBy("match_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(has_stats()).alias("_keep")
    )
    dropped = grp.groupBy("ingested_at").agg(F.sum(F.when(~F.col("_keep"), F.col("_n")).otherwise(0)).alias("dropped_player_rows"))
    out = counted(matches, "match_rows")
    for df in (counted(lineups, "player_rows"), counted(shots, "shot_rows"), counted(team_stats, "team_stat_rows"), dropped):
        out = out.join(df, "ingested_at", "full_outer")
    return out.select(
        "ingested_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["match_rows", "player_rows", "shot_rows", "team_stat_rows", "dropped_player_rows"]],
    )


ERROR_WORDS = ["error", "traceback", "fail", "403", "banned"]


def run_log_outcomes(documents: DataFrame) -> DataFrame:
    """One outcome row per scheduled-run log with a header: label, tournament,
    season, success, summary counts and the first error line."""
    logs = documents.filter(F.col("doc_kind") == "run_log")
    header = r"(?m)^=+[ \t]*\r?\n[ \t]*(\S+)[ \t]+\[tournament=([^ \]]*) season=([^\]]*)\]"
    summary = r"(?m)^Summary:\s*([\d,]+) matches \| ([\d,]+) player rows \| ([\d,]+) shots \| ([\d,]+) team-stat rows"
    has_header = F.col("body").rlike(header)

    def count(i: int):
        txt = F.regexp_extract("body", summary, i)
        return F.when(txt == "", F.lit(None)).otherwise(F.regexp_replace(txt, ",", "").cast("bigint"))

    lines = F.split(F.col("body"), r"\r?\n")
    pattern = "|".join(ERROR_WORDS)
    errors = F.filter(lines, lambda ln: F.lower(ln).rlike(pattern))
    return logs.filter(has_header).select(
        "doc_id",
        F.regexp_extract("body", header, 1).alias("label"),
        F.regexp_extract("body", header, 2).alias("tournament_id"),
        F.regexp_extract("body", header, 3).alias("season_id"),
        F.col("body").rlike(r"(?m)^Removed from queue:").alias("success"),
        count(1).alias("matches"), count(2).alias("player_rows"), count(3).alias("shots"), count(4).alias("team_stat_rows"),
        F.trim(F.get(errors, 0)).alias("first_error"),
    )


def run_totals(outcomes: DataFrame) -> DataFrame:
    """Successful and failed run counts."""
    return outcomes.agg(F.count_if("success").alias("succeeded"), F.count_if(~F.col("success")).alias("failed"))


def daily_digest(regressions: DataFrame, stale: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One list of findings: link-rate drops, stale tables, failed runs and run totals."""
    drops = regressions.select(F.lit("link_drop").alias("kind"), F.col("league_name").alias("subject"), F.col("drop").cast("double").alias("value"))
    old = stale.filter("stale").select(F.lit("stale").alias("kind"), F.col("table_name").alias("subject"), F.col("age_days").cast("double").alias("value"))
    failed = outcomes.filter(~F.col("success")).select(F.lit("run_failed").alias("kind"), F.col("label").alias("subject"), F.lit(None).cast("double").alias("value"))
    totals = run_totals(outcomes).select(F.explode(F.array(
        F.struct(F.lit("runs").alias("kind"), F.lit("total").alias("subject"), F.col("succeeded").cast("double").alias("value")),
        F.struct(F.lit("runs").alias("kind"), F.lit("failed").alias("subject"), F.col("failed").cast("double").alias("value")),
    )).alias("r")).select("r.*")
    return drops.unionByName(old).unionByName(failed).unionByName(totals)
