"""Delimited text sources read with declared schemas, never inferred.

Files carry a header. By default the header must name the declared columns in
order (a mismatch is an error); columns are then renamed to our names. Quotes
follow RFC 4180: a field may be wrapped in double quotes and an inner quote is
written twice (`escape='"'`), so values holding the separator survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.numbers import parse_decimal, parse_integer
from vitrine.schemas import EVENT_COLUMNS, EVENT_FILE_HEADER, PRODUCT_COLUMNS, PRODUCT_DDL, PRODUCT_FILE_HEADER


def _text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_delimited_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: Sequence[str],
    names: Sequence[str] | None = None,
    sep: str = ",",
    check_header: bool = True,
    multiline: bool = True,
    with_file_path: bool = False,
    recursive: bool = False,
    file_pattern: str | None = None,
) -> DataFrame:
    """Read delimited files as text columns.

    `header` is the column list the files declare; `names` renames them.
    Empty fields come back null. With `check_header`, a file whose header
    differs from `header` fails the read. `multiline` lets quoted values hold
    line breaks (each file is then read whole, which suits hourly export
    files). `with_file_path` adds `_file_path`, the full path of the file
    each row came from. `recursive` reads every file under the given folder
    (optionally only names matching `file_pattern`), which lists a deep
    folder tree far faster than a glob over it.
    """
    reader = (
        spark.read.schema(_text_schema(header))
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", not check_header)
        .option("multiLine", multiline)
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    # A quoted empty field ("") reads as empty text; like an empty field it means null.
    cols = [F.when(F.col(h) != "", F.col(h)).alias(n) for h, n in zip(header, names or header)]
    if with_file_path:
        cols.append(F.col("_metadata.file_path").alias("_file_path"))
    return df.select(*cols)


def typed_columns(df: DataFrame, ddl: str) -> DataFrame:
    """Cast text columns to the types of a DDL string, strictly.

    Decimal and integer columns accept only plain numerals; other types use a
    lenient cast. Text stays as read.
    """
    schema = T.StructType.fromDDL(ddl)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            out.append(parse_decimal(c, f.dataType.precision, f.dataType.scale).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out.append(parse_integer(c, f.dataType.simpleString()).alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: Sequence[str],
    ddl: str,
    sep: str = ",",
    check_header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header into the declared types of `ddl`.

    `header` names the file's columns in order; they are bound by position to
    the DDL's columns. Turn `multiline` off for large files whose values hold no
    line breaks: several tasks then share a file.
    """
    names = [f.name for f in T.StructType.fromDDL(ddl).fields]
    text = read_delimited_text(spark, paths, header, names, sep=sep, check_header=check_header, multiline=multiline)
    return typed_columns(text, ddl)


def read_event_exports(
    spark: SparkSession, paths: str | Sequence[str], landing_root: str | None = None, recursive: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the tracker's `;`-separated event exports as five text columns.

    `paths` are files, globs, or (with `recursive`) a landing folder whose
    `.csv` files are all read. With `landing_root`, a `file_name` column
    holds each file's path relative to that root (for example
    `tracker-00/2024-01-01/events_00.csv`). Turn `multiline` off for large
    files whose values hold no line breaks: several tasks then share a file.
    """
    df = read_delimited_text(
        spark, paths, EVENT_FILE_HEADER, EVENT_COLUMNS, sep=";", with_file_path=landing_root is not None,
        multiline=multiline, recursive=recursive, file_pattern="*.csv" if recursive else None,
    )
    if landing_root is None:
        return df
    return df.withColumn("file_name", relative_file_name(F.col("_file_path"), landing_root)).drop("_file_path")


def relative_file_name(file_path, landing_root: str):
    """Path of a file relative to the landing root, from a `_metadata.file_path` URI."""
    root = landing_root.rstrip("/").removeprefix("file:")
    # The metadata path is a URI such as file:/root/x/a.csv; keep what follows the root.
    return F.regexp_extract(file_path, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?" + _quote(root) + "/(.*)$", 1)


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def read_product_csv(spark: SparkSession, paths: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Read the product dimension CSV: three text columns and price as DECIMAL(18,2)."""
    return read_csv_typed(spark, paths, PRODUCT_FILE_HEADER, PRODUCT_DDL, multiline=multiline)


def products_from_text(df: DataFrame) -> DataFrame:
    """Type product rows already held as text exactly as `read_product_csv` types the file.

    Empty text becomes null, as an empty CSV field does.
    """
    cols = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in PRODUCT_COLUMNS]
    return typed_columns(df.select(*cols), PRODUCT_DDL)


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task list many files, unless the session has a setting of its own.

    By default Spark starts a task for each of up to 10,000 files, and the driver gets a report from every task.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, 4 * spark.sparkContext.defaultParallelism)


def stream_event_exports(spark: SparkSession, path: str, landing_root: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """The tracker's export files as a stream: five text columns plus `file_name`.

    New `.csv` files anywhere under the folder `path` are picked up as they
    arrive; the stream's checkpoint records which files were read, so each
    file is read once across restarts.
    """
    _list_in_few_tasks(spark)
    reader = (
        spark.readStream.schema(_text_schema(EVENT_FILE_HEADER))
        .option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("enforceSchema", False).option("multiLine", True)
        .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(path)
    cols = [F.when(F.col(h) != "", F.col(h)).alias(n) for h, n in zip(EVENT_FILE_HEADER, EVENT_COLUMNS)]
    return df.select(*cols, relative_file_name(F.col("_metadata.file_path"), landing_root).alias("file_name"))
