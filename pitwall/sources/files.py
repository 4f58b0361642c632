"""File readers and writers: CSV, JSON and Parquet.

Readers always take an explicit schema except the untyped preview, so no job pays
for schema inference and a type never depends on the data.  CSV is parsed
permissively: a field that does not parse becomes NULL and the row stays; extra
fields are dropped and missing ones are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import MISSING_TOKEN
from pitwall.sources.specs import DatasetSpec

# Reader options every raw CSV dataset shares: the missing-value token is NULL, a
# doubled quote inside a quoted field is one quote, and white space is data.
CSV_READ_OPTIONS = {
    "nullValue": MISSING_TOKEN,
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Writer options for CSV in the source layout.  Spark's writer trims white space by
# default, which would lose a trailing space in a name.
CSV_WRITE_OPTIONS = {
    "nullValue": MISSING_TOKEN,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_scan_untyped(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every column as text: names from the header, else ``_c0``, ``_c1``, ...

    No token is declared, so ``\\N`` stays the two-character text, and an empty field is an
    empty text.
    """
    return (spark.read.option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path, header=header, inferSchema=False).fillna(""))


def struct_schema(ddl: str) -> StructType:
    """A DDL column list as a ``StructType``."""
    return StructType.fromDDL(ddl)


def csv_scan(spark: SparkSession, path: str, schema: str | StructType, header: bool = True,
             multiline: bool = False, **options: str) -> DataFrame:
    """A CSV file or folder under a fixed schema, bound by position.

    ``multiline`` lets quoted fields span lines; Spark cannot split such a file, so
    keep it for datasets that need it and deliver those as many files.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    reader = reader.option("header", header).option("multiLine", multiline)
    # Bind columns by position, as declared, whatever the header says.
    reader = reader.option("enforceSchema", True)
    return reader.options(**options).csv(path)


def parquet_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet file or folder; partition columns are recovered from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, root: str, spec: DatasetSpec, fmt: str = "parquet") -> DataFrame:
    """One raw dataset as delivered under ``root``, in the spec's raw schema.

    ``fmt`` is ``csv`` for the source files (``circuits.csv``, the ``lap_times/``
    folder, ...) or ``parquet`` for the same datasets delivered as
    ``<name>.parquet``; both give the raw column names and types in file order.
    """
    if fmt == "csv":
        return csv_scan(spark, f"{root}/{spec.csv_path}", spec.raw_schema,
                        header=spec.header, multiline=spec.multiline, **spec.csv_options)
    if fmt == "parquet":
        return parquet_scan(spark, f"{root}/{spec.name}.parquet", spec.raw_schema)
    raise ValueError(f"unknown raw format {fmt!r}")


def raw_path(root: str, spec: DatasetSpec, fmt: str = "parquet") -> str:
    return f"{root}/{spec.csv_path}" if fmt == "csv" else f"{root}/{spec.name}.parquet"


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", **options: str | int) -> None:
    """Write CSV in the source layout: quotes where needed, doubled quotes, ``\\N`` for NULL."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", header).options(**options).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                  mode: str = "overwrite") -> None:
    """Write a Parquet folder, with one subfolder per value of ``partition_by``."""
    writer = cluster_for_write(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows arranged for a write with one folder per value of ``partition_by``.

    The ``rebalance`` hint clusters rows by those columns and lets adaptive execution
    size the write tasks: a large value (a season late in the data) is split over
    several tasks and small ones are merged, so folders get few files and no task
    holds a whole large season.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


# Drivers delivered as JSON: the raw fields at top level and the name as an object.
DRIVERS_JSON_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)


def json_scan(spark: SparkSession, path: str, schema: str, multiline: bool = False,
              recursive: bool = False) -> DataFrame:
    """Line-delimited JSON, or with ``multiline`` files each holding one JSON array of records.

    ``recursive`` reads every file below ``path`` without turning folder names into
    columns.
    """
    reader = spark.read.schema(schema).option("multiLine", multiline)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(path)


def flatten_driver_name(df: DataFrame) -> DataFrame:
    """Lift ``name.forename`` and ``name.surname`` to top-level raw driver columns."""
    return df.select(
        "driverId", "driverRef", "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality", "url",
    )
