"""Readers for delivered text files and warehouse tables.

* ``read_feed_csv``: a period's headed CSV feed with the explicit listing
  schema; only the empty field is null, so text such as 'NA' stays text.
* ``read_warehouse_table``: a table or view over JDBC (or the catalog), with
  decimal columns cast to double.
* ``read_history_files``: per-metro history files whose headers may differ in
  order, case, padding and separator. Files are grouped by their header (the
  first line of each file is read on the driver, nothing else), each group is
  one distributed CSV scan, and the groups are aligned by column name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rentscope.contracts import HISTORY_CONTRACT, HISTORY_MISSING_TEXT, StopCondition
from rentscope.functions.text import blank_to_null
from rentscope.sources.feed import LISTINGS_DDL

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_feed_csv(spark: SparkSession, path: str, schema: str = LISTINGS_DDL) -> DataFrame:
    """Headed CSV feed with an explicit schema; only '' is null."""
    return spark.read.option("header", True).option("nullValue", "").option("emptyValue", "").schema(schema).csv(path)


def read_warehouse_table(spark: SparkSession, table: str, url: str | None = None, properties: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """A warehouse table: over JDBC when ``url`` is given, else from the catalog.

    ``predicates`` are conditions that split a large table; each is read by a task
    of its own, and together they must cover every row once. Decimal columns
    become double."""
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {}) if url else spark.table(table)
    casts = {f.name: F.col(f.name).cast("double") for f in df.schema.fields if isinstance(f.dataType, DecimalType)}
    return df.withColumns(casts) if casts else df


def _first_line(spark: SparkSession, path) -> str:
    jvm = spark.sparkContext._jvm
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def _header(line: str) -> tuple[str, tuple[str, ...]]:
    """Separator (comma, else tab) and the trimmed, lower-cased column names."""
    sep = "," if line.count(",") >= line.count("\t") else "\t"
    return sep, tuple(c.strip().strip('"').lower() for c in line.split(sep))


def read_history_files(spark: SparkSession, directory: str, glob: str = "??.csv") -> DataFrame:
    """Union of the history files in ``directory`` matching ``glob``, aligned
    by column name; columns a file lacks are null. All values are read as
    text, with separators, quotes and line breaks inside them; ``file`` tells
    where a row comes from. :func:`convert_history` casts them."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(directory)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, glob)) or []
    groups: dict[tuple[str, tuple[str, ...]], list[str]] = defaultdict(list)
    for st in statuses:
        if st.isFile():
            groups[_header(_first_line(spark, st.getPath()))].append(st.getPath().toString())
    out = None
    for (sep, names), files in sorted(groups.items()):
        part = spark.read.option("header", True).option("sep", sep).option("nullValue", "").option("multiLine", True).option("escape", '"').csv(files)
        part = part.select("*", "_metadata.file_path").toDF(*names, "file")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no history files match {glob} under {directory}")
    return out


def convert_history(rows: DataFrame, columns: Sequence[str], required: Sequence[str] = ("realid", "survdate")) -> DataFrame:
    """Text rows cast to the types of the history column contract.

    Text is trimmed, and its spellings of 'missing' are null; so are numbers of -1
    and a size of 0. Dates are written MM/DD/YYYY. A value that does not convert
    is null, and ``rescued`` lists its column and its text exactly as written. Stops when
    a required column is missing from a file.
    """
    absent = [c for c in required if c not in rows.columns]
    partly = rows.groupBy("file").agg(*[F.count(c).alias(c) for c in required]).filter(" or ".join(f"{c} = 0" for c in required)) if not absent else rows.limit(0)
    if absent or not partly.isEmpty():
        raise StopCondition(f"history files lack a required column: {absent or [r.file for r in partly.select('file').take(5)]}")
    typed, rescued = {}, []
    for c in columns:
        kind, text = HISTORY_CONTRACT[c].type, F.trim(c)
        if kind == "string":
            typed[c] = blank_to_null(c, HISTORY_MISSING_TEXT)
            continue
        value = F.when(text.rlike(_NUMBER), text.cast("double")) if kind == "double" else F.try_to_date(text, "MM/dd/yyyy")
        unknown = text.isNotNull() & ~text.isin(*HISTORY_MISSING_TEXT) & value.isNull()
        rescued.append(F.when(unknown, F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))))
        typed[c] = value if kind == "date" else F.when((value != -1) & ((value != 0) if c == "size" else F.lit(True)), value)
    return rows.select("file", *[value.alias(c) for c, value in typed.items()], F.array_compact(F.array(*rescued)).alias("rescued"))


def rescued_values(converted: DataFrame) -> DataFrame:
    """Every value that did not convert: ``file``, ``column`` and ``text``."""
    return converted.select("file", F.explode("rescued").alias("r")).select("file", "r.column", "r.text")


def read_phase_history_files(spark: SparkSession, directory: str) -> DataFrame:
    """Retail construction-phase files, named PH plus a metro code."""
    return read_history_files(spark, directory, "PH*.csv")
