"""Headered CSV export and ingest with declared schemas.

Written files keep every value readable back to the same typed value: null
is an empty field, an empty string is ``""``, timestamps are
``yyyy-MM-dd HH:mm:ss``, dates ``yyyy-MM-dd`` and spaces around text are kept.
Reads never infer types; malformed rows are either counted (``PERMISSIVE``
with a corrupt-record column) or fail the job (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
CORRUPT_COLUMN = "_corrupt_record"

# A quoted empty field is read as this marker and then turned back into "",
# because Spark would otherwise read it as null like an unquoted empty field.
_EMPTY_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


class NoCsvFilesError(FileNotFoundError):
    """Raised when a folder that should hold CSV files holds none."""


def write_csv(df: DataFrame, path: str, *, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV part files under ``path``, replacing earlier output.

    Part files are written in parallel, one per partition. ``single_file``
    funnels the data through one task to produce one file; use it only for
    small tables that a single-file consumer needs.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode)
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    # An empty string is written quoted, so it reads back as "" rather than null.
    writer = writer.option("emptyValue", '""')
    writer.option("quoteAll", "false").csv(path)


def csv_files_present(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one ``*.csv`` file (contents are not read)."""
    try:
        listing = (
            spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path").limit(1)
        )
        return bool(listing.take(1))
    except Exception as exc:  # a missing folder is reported the same way
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_csv_dir(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    mode: str = "FAILFAST",
    multiline: bool = True,
    file_column: str | None = None,
) -> DataFrame:
    """Read every ``*.csv`` file in ``path`` with a declared schema.

    ``mode="PERMISSIVE"`` keeps malformed rows with their raw text in a
    ``_corrupt_record`` column (see :func:`split_rejected`); the default
    ``FAILFAST`` stops on the first one. Quoted text may hold line breaks;
    ``multiline=False`` gives that up so that one large file can be read by
    many tasks. ``file_column`` adds the path of each row's file under that name.
    Raises :class:`NoCsvFilesError` when the folder holds no CSV file.
    """
    if not csv_files_present(spark, path):
        raise NoCsvFilesError(f"no *.csv file in {path}")
    read_schema = schema
    reader = spark.read.option("pathGlobFilter", "*.csv").option("mode", mode).option("multiLine", str(multiline).lower())
    if mode.upper() == "PERMISSIVE":
        read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    df = reader.option("emptyValue", _EMPTY_MARKER).schema(read_schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name != CORRUPT_COLUMN
            else F.col(f.name)
            for f in read_schema.fields
        ],
        *([F.col("_metadata.file_path").alias(file_column)] if file_column else []),
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``PERMISSIVE`` read into (good rows without the corrupt column, rejected rows)."""
    good = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull())
    return good, bad


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, *, mode: str = "FAILFAST") -> DataFrame:
    """Read headered CSV from a file or folder.

    With a schema the types are declared (preferred: no extra pass, no
    surprises); without one they are inferred, which costs a pass over the
    data. An empty field is null. Times use ``yyyy-MM-dd HH:mm:ss``.
    """
    if schema is not None:
        return read_csv_dir(spark, path, schema, mode=mode)
    reader = spark.read.option("inferSchema", "true").option("mode", mode).option("emptyValue", _EMPTY_MARKER)
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
