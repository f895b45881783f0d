"""Readers and writers for subscription extracts, priors, costs, models and reports.

Subscriptions are kept in one internal form: the descriptive columns plus
``amounts``, an array of revenue per billing period in period order. The
array is built straight from the wide period columns, so projecting a single
period still prunes the scan to that column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import Periodicity, periodicity
from ..session import run_dir
from .versions import latest_parts, latest_version, make_folder, next_version, read_latest

MODEL_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("country", T.StringType()),
    T.StructField("network_operator", T.StringType()), T.StructField("advertiser", T.StringType()),
    T.StructField("period", T.IntegerType()), T.StructField("rate", T.DoubleType()), T.StructField("weight", T.DoubleType()),
])

# Declared types of an extract's columns; period columns are doubles.
EXTRACT_TYPES: dict[str, T.DataType] = {
    "tracking_id": T.StringType(),
    "joined_date": T.DateType(),
    "joined_week": T.IntegerType(),
    "joined_month": T.IntegerType(),
    "region": T.StringType(),
    "country": T.StringType(),
    "network_operator": T.StringType(),
    "pid": T.LongType(),
    "advertiser": T.StringType(),
    "advertiser_id": T.LongType(),
    "periodicity": T.StringType(),
    "price_point": T.DoubleType(),
}

# CSV settings that keep text exactly as given: only an empty field is NULL,
# an empty string stays quoted, and blanks at either end are kept.
_CSV_WRITE = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
# An unquoted empty field reads as the NULL marker, a character no text holds; a
# quoted one stays an empty string. Values may hold line breaks.
_CSV_READ = {
    "header": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",  # files whose headers differ are an error, not shifted columns
}
_PACKED = (".gz", ".deflate", ".lz4", ".snappy", ".zst")  # endings of compressed files that only one task can read
# What the text of a typed field must look like, besides being convertible.
_TYPE_PATTERNS = {
    "int": "^[+-]?[0-9]+$",
    "bigint": "^[+-]?[0-9]+$",
    "double": "^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$",
    "date": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _no_nan_sql(col: str) -> str:
    """A double column with a floating NaN read as a missing value, as aggregates skip it."""
    return f"CASE WHEN isnan(CAST(`{col}` AS DOUBLE)) THEN NULL ELSE CAST(`{col}` AS DOUBLE) END"


def to_subscriptions(wide: DataFrame, g: Periodicity | str, whole_rows: bool = False) -> DataFrame:
    """The internal subscription form from a wide extract with ``<unit>NN`` columns.

    Missing period columns become NULL periods, so a short extract still
    yields ``horizon`` values per row. The array is one SQL expression, so
    building it costs one call into the JVM however long the horizon.

    Periods that nothing reads are skipped. With ``whole_rows`` all are read, but
    the code compiled for a row stays short, which is faster where every period counts.
    """
    g = periodicity(g)
    present = set(wide.columns)
    value = "CAST(`{}` AS DOUBLE)".format if whole_rows else _no_nan_sql
    items = [value(c) if c in present else "CAST(NULL AS DOUBLE)" for c in g.period_cols()]
    amounts = f"array({', '.join(items)})"
    if whole_rows:
        amounts = f"transform({amounts}, x -> CASE WHEN isnan(x) THEN NULL ELSE x END)"
    keep = [c for c in wide.columns if not (c.startswith(g.unit) and c[len(g.unit):].isdigit())]
    return wide.select(*keep, F.expr(amounts).alias("amounts"))


def read_subscriptions(spark: SparkSession, path: str, g: Periodicity | str, whole_rows: bool = False) -> DataFrame:
    """Subscriptions from a Parquet extract, in the internal form."""
    return to_subscriptions(spark.read.parquet(path), g, whole_rows)


def to_wide(subs: DataFrame, g: Periodicity | str, column: str = "amounts") -> DataFrame:
    """The flat layout again: one ``<unit>NN`` column per period instead of the array."""
    g = periodicity(g)
    others = [c for c in subs.columns if c != column]
    return subs.select(*others, *[F.expr(f"`{column}`[{i}]").alias(name) for i, name in enumerate(g.period_cols())])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def write_extract(df: DataFrame, path: str, sep: str = ";", compression: str = "gzip") -> None:
    """Stage a flat extract as compressed delimited text with a lower-case header, as the next version of ``path``."""
    (normalize_columns(df).write.options(**_CSV_WRITE).option("sep", sep).option("compression", compression)
     .csv(next_version(df.sparkSession, path)))


def extract_schema(columns: list[str], g: Periodicity | str | None = None) -> T.StructType:
    """Declared types for the given header, in header order; unknown columns are text."""
    unit = periodicity(g).unit if g is not None else None

    def typ(name: str) -> T.DataType:
        if name in EXTRACT_TYPES:
            return EXTRACT_TYPES[name]
        if unit and name.startswith(unit) and name[len(unit):].isdigit():
            return T.DoubleType()
        return T.StringType()

    return T.StructType([T.StructField(c, typ(c), True) for c in columns])


def one_line_each(lines: DataFrame, sep: str) -> bool:
    """Whether each line of text files is a record by itself, so that the files can be read from any line on.

    It is not when a quoted value holds a line break, or when only some lines end in CR.
    """
    quoted, bare = '"[^"\\r]*+(?:""[^"\\r]*+)*+"', f'(?!")[^\\x{ord(sep):02x}\\r]*+'
    whole = F.when(F.col("value").contains('"') | F.col("value").contains("\r"),
                   F.col("value").rlike(f"\\A(?:{quoted}|{bare})(?:\\x{ord(sep):02x}(?:{quoted}|{bare}))*+\\r?\\z")).otherwise(True)
    found = lines.agg(F.coalesce(F.bool_and(whole), F.lit(True)).alias("whole"), F.count_distinct(F.endswith("value", F.lit("\r"))).alias("ends")).first()
    return found["whole"] and found["ends"] <= 1


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Delimited text as text columns, read in many tasks however few files there are.

    A single compressed file can only be unpacked from its beginning, so it is first stored
    unpacked in the shared folder. Several compressed files, and files with line breaks
    inside values, are read in one task each, and their rows are dealt out for what follows.
    """
    csv = spark.read.options(**_CSV_READ).option("sep", sep)
    lines = spark.read.option("lineSep", "\n").text(path)
    packed = [name for name in lines.inputFiles() if name.endswith(_PACKED)]
    if len(packed) == 1 == len(lines.inputFiles()):
        unpacked = run_dir(spark, "unpacked")
        lines.write.text(unpacked)
        if one_line_each(spark.read.option("lineSep", "\n").text(unpacked), sep):
            return csv.option("multiLine", "false").csv(unpacked)
    elif not packed and one_line_each(lines, sep):
        return csv.option("multiLine", "false").csv(path)
    return csv.csv(path).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.monotonically_increasing_id())


def read_extract_text(spark: SparkSession, path: str, g: Periodicity | str, sep: str = ";") -> DataFrame:
    """A text extract with declared types and ``bad_fields``, the fields whose text is no value of their type.

    ``path`` is a file or a folder of files, plain or compressed, whoever wrote it; of
    extracts staged by :func:`write_extract` the newest is read. All files of a folder
    must have the same header. In files whose lines end in CRLF, a CRLF inside a value is
    read as one line feed. Columns go by its names in lower case. ``bad_fields`` holds (column_name, value)
    structs; the fields themselves are NULL there. Only an empty field is NULL,
    the text ``NA`` stays a value.
    """
    raw = normalize_columns(read_delimited(spark, latest_version(spark, path) or path, sep))
    types = {f.name: f.dataType.simpleString() for f in extract_schema(raw.columns, g).fields}
    typed = {c: t for c, t in types.items() if t in _TYPE_PATTERNS}
    # Each field is converted once; what had text and became NULL is bad.
    values = raw.select(*[F.expr(f"try_cast(CASE WHEN `{c}` RLIKE '{_TYPE_PATTERNS[typed[c]]}' THEN `{c}` END AS {typed[c]})").alias(c) if c in typed else F.col(c)
                          for c in raw.columns], *[F.col(c).alias(f"{c} text") for c in typed])
    bad = ", ".join(f"CASE WHEN `{c} text` IS NOT NULL AND `{c}` IS NULL THEN named_struct('column_name', '{c}', 'value', `{c} text`) END" for c in typed)
    return values.select(*raw.columns, F.expr(f"array_compact(array({bad}))").alias("bad_fields"))


def read_extract(spark: SparkSession, path: str, g: Periodicity | str, sep: str = ";") -> DataFrame:
    """The rows of a text extract whose fields all fit their types, in the internal form."""
    return to_subscriptions(read_extract_text(spark, path, g, sep).where("size(bad_fields) = 0").drop("bad_fields"), g)


def bad_field_report(text: DataFrame) -> DataFrame:
    """Rows per tracking_id, column and text of the bad fields found by :func:`read_extract_text`."""
    return (text.select("tracking_id", F.explode("bad_fields").alias("f"))
            .groupBy("tracking_id", "f.column_name", "f.value").agg(F.count("*").alias("rows")))


def column_profile(df: DataFrame) -> DataFrame:
    """What a table holds, one row per column: column_name, rows, filled (not NULL) and total.

    ``total`` is the sum of a number column and the number of characters of a text
    column; it is NULL for other types and without values. One pass over the table.
    """
    def total(field: T.StructField) -> str:
        if isinstance(field.dataType, T.NumericType):
            return f"sum(CAST(`{field.name}` AS DOUBLE))"
        return f"CAST(sum(length(`{field.name}`)) AS DOUBLE)" if isinstance(field.dataType, T.StringType) else "CAST(NULL AS DOUBLE)"

    columns = [f"named_struct('column_name', '{f.name}', 'rows', count(*), 'filled', count(`{f.name}`), 'total', {total(f)})" for f in df.schema.fields]
    return df.agg(F.expr(f"array({', '.join(columns)})").alias("columns")).select(F.inline("columns"))


def write_report(df: DataFrame, path: str, sep: str | None = None, partition_by: str | None = None,
                 covers: Iterable[object] = ()) -> DataFrame:
    """Write a report as the next version of ``path`` and return what was written.

    With ``sep`` it is delimited text with a header, else Parquet. Partitions of a
    partitioned report are replaced one by one: readers take each from the newest
    version that has it. ``covers`` are partition values that this version replaces
    even if it has no rows for them.
    """
    spark = df.sparkSession
    w = df.write.partitionBy(partition_by) if partition_by else df.write
    folder = next_version(spark, path)
    for value in covers:
        make_folder(spark, f"{folder}/{partition_by}={value}")
    w = w.mode("append")  # the version's folder may hold such empty partitions
    if sep is None:
        w.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)
    w.options(**_CSV_WRITE).option("sep", sep).csv(folder)
    return spark.read.options(**_CSV_READ).option("sep", sep).schema(df.schema).csv(folder)


def read_report(spark: SparkSession, path: str, schema: T.StructType, sep: str | None = None,
                partition_by: str | None = None) -> DataFrame:
    """The newest state of a report written by :func:`write_report`."""
    if partition_by:
        parts = latest_parts(spark, path, partition_by)
        found = spark.read.schema(schema).option("basePath", path).parquet(*parts) if parts else spark.createDataFrame([], schema)
        return found.select(*schema.names)
    if sep is None:
        return read_latest(spark, path, schema)
    return spark.read.options(**_CSV_READ).option("sep", sep).schema(schema).csv(latest_version(spark, path))


def write_levels(df: DataFrame, path: str, level_col: str = "level") -> DataFrame:
    """One output folder per roll-up level (``level=<name>``); returns what was written."""
    return write_report(df, path, partition_by=level_col)


def read_priors(spark: SparkSession, path: str, g: Periodicity | str) -> DataFrame:
    """Regional prior curves of one periodicity: ``region, period, rate, weight``."""
    g = periodicity(g)
    return (spark.read.parquet(path).where(F.col("periodicity") == g.unit)
            .select("region", "period", "rate", "weight"))


def read_costs(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Payout rows keyed by (network_operator, advertiser, country)."""
    if sep is None:
        df = spark.read.parquet(path)
    else:
        df = spark.read.options(**_CSV_READ).option("sep", sep).option("inferSchema", "false").csv(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select("network_operator", "advertiser", "country", F.col("payout").cast("double"))


def save_model(model: DataFrame, path: str, g: Periodicity | str) -> None:
    """Store a long model by periodicity and level; saving again replaces the model of that periodicity."""
    folder = next_version(model.sparkSession, f"{path}/periodicity={periodicity(g).unit}")
    model.select(*MODEL_SCHEMA.names).write.partitionBy("level").parquet(folder)


def load_model(spark: SparkSession, path: str, g: Periodicity | str) -> DataFrame:
    """Reload the model of one periodicity saved by :func:`save_model`."""
    return read_latest(spark, f"{path}/periodicity={periodicity(g).unit}", MODEL_SCHEMA).select(*MODEL_SCHEMA.names)
