"""From the raw feed to load-ready rows.

The raw feed is delivered at least once, out of order and dirty.  A row
enters the model only when it satisfies every staging rule; exact repeats
(equal in every column, nulls equal to nulls) are kept once.  Text is never
trimmed or case-folded: 'E3M2 ' is a map code of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail import schemas
from tictrail.functions.rules import broken_rules, is_valid, staging_rules
from tictrail.operators.sequence import CHUNK, CHUNK_TICS, by_chunk, chunk_of

RAW_COLUMNS = [f.name for f in schemas.TELEMETRY_RAW.fields]


def validate_staging(raw: DataFrame) -> DataFrame:
    """(rule, violations): rows breaking each staging rule, zero counts included, in one pass."""
    rules = staging_rules()
    counts = raw.agg(*[F.count_if(pred).alias(name) for name, pred in rules])
    return counts.unpivot([], [name for name, _ in rules], "rule", "violations")


def quarantine(raw: DataFrame) -> DataFrame:
    """The invalid rows, each with the names of the rules it breaks."""
    return raw.where(~is_valid()).withColumn("broken_rules", broken_rules())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows breaking no staging rule, repeats included.

    Any distinct over these rows equals the same distinct over the clean
    rows, so dimensions are derived from here without waiting for the
    repeat-removal shuffle.
    """
    return raw.select(*RAW_COLUMNS).where(is_valid())


def clean_feed(raw: DataFrame, chunk_tics: int = CHUNK_TICS, narrow: bool = False) -> DataFrame:
    """Valid rows, exact repeats removed, with the tic chunk of sequence.py.

    Rows are hash-partitioned by (session, chunk) once; the repeat removal,
    the ordered session operators and the per-session aggregates downstream
    all reuse that partitioning, so the feed is shuffled a single time.
    Set `narrow` where only a few columns are read (see by_chunk).
    """
    valid = valid_rows(raw).withColumn(CHUNK, chunk_of("tic", chunk_tics))
    return by_chunk(valid, narrow=narrow).dropDuplicates()


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """The load-ready rows: all 17 columns unchanged, one row per distinct valid row."""
    return clean_feed(raw).drop(CHUNK)


def write_clean_telemetry(raw: DataFrame, out_dir: str) -> DataFrame:
    """Writes the clean rows (out_dir/clean), the quarantine with broken rules (out_dir/quarantine)
    and a one-row report of valid, invalid and repeated rows (out_dir/report); returns the report."""
    clean_telemetry(raw).write.mode("errorifexists").parquet(f"{out_dir}/clean")
    quarantine(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    spark = raw.sparkSession
    written = spark.read.parquet(f"{out_dir}/clean")
    counts = raw.agg(F.count_if(is_valid()).alias("valid_rows"), F.count_if(~is_valid()).alias("invalid_rows"))
    counts = counts.withColumn("clean_rows", written.agg(F.count(F.lit(1))).scalar())
    report = counts.select(
        "valid_rows", "invalid_rows", (F.col("valid_rows") - F.col("clean_rows")).alias("repeated_rows"), "clean_rows"
    )
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
