"""Typed scans of the landed tables.

``read_raw`` always applies the declared schema, so a missing or renamed
column is NULL rather than an inferred type, and Parquet column pruning and
filter pushdown apply to every scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from touchline.sources.schemas import RAW_SCHEMAS

#: How lists are kept as CSV: quotes are doubled, and outer spaces belong to the text.
CSV_FORMAT = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def table_path(root: str, table: str) -> str:
    """Location of one landed table under ``root``."""
    single = os.path.join(root, f"{table}.parquet")
    return single


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed scan of a landed table, a lookup or the landed documents."""
    schema = RAW_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(root, table))


#: Stands for quoted empty text while a list is read; no text holds this unassigned character.
_EMPTY = "\uffff"


def load_seed(spark: SparkSession, path: str, schema: StructType, keep_empty: bool = False) -> DataFrame:
    """Load a headed UTF-8 CSV list, a file or a folder of them, as :func:`~touchline.sources.sinks.export_csv` writes it.

    Ids stay strings, and texts keep their spaces, quotes, commas and invisible
    characters.  An empty field is NULL; so is quoted empty text, unless
    ``keep_empty``.  Line ends may be LF or CRLF, and one inside a field comes
    back as LF.
    """
    rows = spark.read.options(**CSV_FORMAT, nullValue="", emptyValue=_EMPTY, multiLine=True).schema(schema).csv(path)
    empty = "" if keep_empty else None
    texts = {f.name: F.when(F.col(f.name) != _EMPTY, F.col(f.name)).when(F.col(f.name) == _EMPTY, F.lit(empty)) for f in schema if f.dataType == StringType()}
    return rows.withColumns(texts)
