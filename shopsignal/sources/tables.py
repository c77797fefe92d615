"""Load the shop tables from a folder with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal import schemas
from shopsignal.session import materialize
from shopsignal.sources.csv_io import csv_files_present, read_csv_dir


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (a Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A shop table as stored: Parquet, or else the headered CSV files of a raw export in ``<name>.csv``."""
    schema = schemas.STORE_ACCOUNTS if name == "store_accounts" else schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        export = f"{data_dir.rstrip('/')}/{name}.csv"
        if "PATH_NOT_FOUND" not in str(error) or not csv_files_present(spark, export):
            raise
        return read_csv_dir(spark, export, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema (no inference)."""
    return nan_to_null(stored_table(spark, data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null and -0.0 into 0.0 in every double column, so NaN counts as missing and equal values group.

    Spark orders NaN above every number (``NaN > 60`` is true), which would
    silently flip comparisons; exports that use NaN for "missing" are read
    as null instead.
    """
    cols = [
        F.when(~F.isnan(f.name), F.col(f.name) + F.lit(0.0).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table plus its stored position: ``_file`` and ``_row`` columns.

    The position is the file path and the row's index inside that file, so it
    does not depend on how Spark splits the files into partitions. Jobs use it
    for "last stored row wins" rules and for seeded draws that must treat
    exact copies as separate rows.
    """
    raw = stored_table(spark, data_dir, name)
    if not raw.inputFiles() or not raw.inputFiles()[0].endswith(".parquet"):
        raw = materialize(raw, name)  # rows of CSV files have no position
    return nan_to_null(
        raw.select(
            *raw.columns,
            raw["_metadata.file_path"].alias("_file"),
            raw["_metadata.row_index"].alias("_row"),
        )
    )


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def browse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "browse_sessions")


def product_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_interactions")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def store_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_accounts")
