"""Input readers, and a CSV form of the staging that keeps every value.  Schemas are fixed; nothing is inferred."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tictrail import schemas

#: Rows per exported file.  Quoted line breaks keep a CSV file from being split, so one task reads it whole.
ROWS_PER_FILE = 1_000_000
#: Quotes are doubled inside quotes, as RFC 4180 says, and nothing else is special; blanks belong to the value.
_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table `name` stored as Parquet under `root`, read with its fixed schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_telemetry_csv(staging: DataFrame, path: str) -> None:
    """Exports the staging's columns to a new folder of CSV files with a header each.

    A null is an empty field and an empty text a pair of quotes.
    """
    columns = staging.select(*schemas.STAGING.fieldNames())
    columns.write.options(**_CSV, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """A telemetry CSV export with a header, read by position into the staging schema.

    An empty field is null; a quoted empty field is an empty text.  A value
    that does not fit its column's type fails every job that reads the column,
    and a record with more or fewer fields than the staging has fails all jobs.
    """
    # Spark takes a field for null if it equals `nullValue`, quoted or not.  No file holds a mark drawn just now.
    null = uuid.uuid4().hex
    options = {**_CSV, "multiLine": True, "mode": "FAILFAST", "enforceSchema": True, "columnPruning": False}
    return spark.read.schema(schemas.STAGING).options(**options, nullValue=null, emptyValue="").csv(path)
