"""The six raw retail tables: presence check, typed reads and header names.

Tables live under one root folder as ``<root>/<name>.parquet`` (or ``.csv``
with a header row).  Presence is probed through Spark's own file listing so
the same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.errors import AnalysisException

# The six input tables, in the order the pipeline reads them.
TABLE_NAMES = ("train", "test", "stores", "oil", "holidays_events", "transactions")

# Tables that the profiling jobs look at (the forecast days are not profiled).
PROFILED_TABLES = ("train", "stores", "oil", "holidays_events", "transactions")

# Delivered column types; "test.date" arrives as text and is parsed leniently.
RAW_SCHEMAS: dict[str, StructType] = {
    "train": StructType([
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("store_nbr", LongType()),
        StructField("family", StringType()),
        StructField("sales", DoubleType()),
        StructField("onpromotion", IntegerType()),
    ]),
    "test": StructType([
        StructField("id", LongType()),
        StructField("date", StringType()),
        StructField("store_nbr", LongType()),
        StructField("family", StringType()),
        StructField("onpromotion", IntegerType()),
    ]),
    "stores": StructType([
        StructField("store_nbr", LongType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("type", StringType()),
        StructField("cluster", IntegerType()),
    ]),
    "oil": StructType([
        StructField("date", DateType()),
        StructField("dcoilwtico", DoubleType()),
    ]),
    "holidays_events": StructType([
        StructField("date", DateType()),
        StructField("type", StringType()),
        StructField("locale", StringType()),
        StructField("locale_name", StringType()),
        StructField("description", StringType()),
        StructField("transferred", BooleanType()),
    ]),
    "transactions": StructType([
        StructField("date", DateType()),
        StructField("store_nbr", LongType()),
        StructField("transactions", LongType()),
    ]),
}

# Text a CSV feed uses for a missing value; mapped to null after a CSV read.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null")

# A quote inside a quoted field is doubled, and a field may contain line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
# Header lines read at a time.
HEADER_READERS = 16


class MissingTablesError(FileNotFoundError):
    """Raised before any data is read when input tables are absent; lists all of them."""

    def __init__(self, missing: list[str], root: str):
        self.missing = list(missing)
        super().__init__(f"missing input tables under {root}: {', '.join(self.missing)}")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files, each read by its own header line; columns are united by normalised name.

    Only header lines are read here, side by side; files with the same one
    then share a scan.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    whole = reader.csv(path)
    files = [unquote(f) for f in whole.inputFiles()]
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: tuple(reader.csv(f).columns), files)) if len(files) > 1 else []
    if len(set(headers)) < 2:
        return whole
    names = {normalize_header(c): c for c in reversed([c for h in headers for c in h])}  # as first delivered
    parts = []
    for header in dict.fromkeys(headers):
        part = normalize_columns(reader.csv([f for f, own in zip(files, headers) if own == header]))
        parts.append(part.toDF(*[names[c] for c in part.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _open(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A table with its delivered headers; headers that differ only in case are reported as a collision."""
    try:
        return spark.read.parquet(path) if fmt == "parquet" else _read_csv(spark, path)
    except AnalysisException as e:
        if e.getCondition() == "COLUMN_ALREADY_EXISTS":
            raise ValueError(f"{path}: two columns normalise to the same name: {e.getMessageParameters()['columnName']}") from e
        raise


def _probe(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        return bool(_open(spark, path, fmt).columns)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def require_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES, fmt: str = "parquet") -> None:
    """Fail with one error naming every absent table; reads only file metadata."""
    missing = [n for n in names if not _probe(spark, table_path(root, n, fmt), fmt)]
    if missing:
        raise MissingTablesError(missing, root)


def normalize_header(name: str) -> str:
    """Header rule: trim, lower-case, each single space becomes an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by ``normalize_header``; two columns may not collide."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


# Tables whose text is read leniently: unreadable values become null instead of failing.
LENIENT_TABLES = ("test",)


def _typed_from_csv(df: DataFrame, schema: StructType, lenient: bool = False) -> DataFrame:
    """Map null tokens to null and cast by name; columns the schema lacks pass through.

    Casts are strict (bad text fails the job under ANSI mode) unless
    ``lenient``, where bad text becomes null.
    """
    cols = []
    for c in df.columns:
        raw = F.col(f"`{c}`")
        cleaned = F.when(raw.isin(*CSV_NULL_TOKENS), None).otherwise(raw)
        if c in schema.fieldNames() and not isinstance(schema[c].dataType, StringType):
            target = schema[c].dataType
            cols.append((cleaned.try_cast(target) if lenient else cleaned.cast(target)).alias(c))
        else:
            cols.append(cleaned.alias(c))
    return df.select(*cols)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet", as_delivered: bool = False) -> DataFrame:
    """One raw table, Parquet as delivered or header CSV typed by name; headers normalised.

    Known columns come first and in order, or all ``as_delivered``.
    """
    df = normalize_columns(_open(spark, table_path(root, name, fmt), fmt))
    if not as_delivered:
        known = [c for c in RAW_SCHEMAS[name].names if c in df.columns]
        df = df.select(*known, *[c for c in df.columns if c not in known])
    return df if fmt == "parquet" else _typed_from_csv(df, RAW_SCHEMAS[name], lenient=name in LENIENT_TABLES)


def read_all(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Check presence of all tables first, then return them keyed by name."""
    names = tuple(names)
    require_tables(spark, root, names, fmt)
    return {n: read_raw(spark, root, n, fmt) for n in names}


def header_map(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES, fmt: str = "parquet") -> DataFrame:
    """Raw column name to normalised name, per table and 1-based position.

    Reads only schemas.  Fails when two columns of one table normalise to the
    same name, since downstream code addresses columns by name.
    """
    require_tables(spark, root, names, fmt)
    rows = []
    for n in names:
        delivered = _open(spark, table_path(root, n, fmt), fmt)
        rows += [(n, pos, raw, new) for pos, (raw, new) in enumerate(zip(delivered.columns, normalize_columns(delivered).columns), start=1)]
    schema = "table_name string, position int, raw_name string, name string"
    return spark.createDataFrame(rows, schema)


def source_check(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Row and column count of each raw table, after checking all are present."""
    tables = read_all(spark, root, TABLE_NAMES, fmt)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB dialect, raw tables as views) for ``source_check``.
SOURCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, {len(RAW_SCHEMAS[n].fields)}::INT AS column_count FROM {n}"
    for n in TABLE_NAMES
)
