"""Players who are written in several ways: tags that differ in outer blanks or case belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identity_key(tag: str | Column) -> Column:
    """What the spellings of one tag have in common: no outer blanks, and lower case by Unicode's default rules.

    The collation is there for its locale-free case rules; the key itself compares byte for byte.
    """
    lower = F.lower(F.collate(F.trim(tag), "UNICODE"))
    return F.collate(lower, "UTF8_BINARY")


def link_identities(feed: DataFrame, registry: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per distinct tag: tag, player, telemetry_rows, registered and survey_rows.

    `player` is the main spelling of the same person's tags: a registered one
    before others, then the one with more telemetry, then the first in byte order.
    """
    none = F.lit(0).cast("long")
    count = F.count(F.lit(1))
    seen = feed.groupBy(F.col("player_name").alias("tag")).agg(count.alias("telemetry_rows"), F.lit(False).alias("registered"), none.alias("survey_rows"))
    known = registry.select(F.col("user_name").alias("tag"), none.alias("telemetry_rows"), F.lit(True).alias("registered"), none.alias("survey_rows"))
    answered = scores.distinct().groupBy(F.col("user_name").alias("tag")).agg(
        none.alias("telemetry_rows"), F.lit(False).alias("registered"), count.alias("survey_rows")
    )
    tags = seen.unionByName(known).unionByName(answered).groupBy("tag").agg(
        F.sum("telemetry_rows").alias("telemetry_rows"), F.bool_or("registered").alias("registered"), F.sum("survey_rows").alias("survey_rows")
    )
    tags = tags.withColumn("_key", identity_key("tag"))
    first = F.min(F.struct(~F.col("registered"), -F.col("telemetry_rows"), "tag"))
    main = tags.groupBy("_key").agg(first["tag"].alias("player"))
    return tags.join(main, "_key").select("tag", "player", "telemetry_rows", "registered", "survey_rows")


def with_main_spelling(rows: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """`rows` with each tag in `column` replaced by its player, the columns in their order; unknown tags stay."""
    names = links.select(F.col("tag").alias(column), F.col("player").alias("_player"))
    replaced = rows.join(names, column, "left").withColumn(column, F.coalesce("_player", column))
    return replaced.select(*rows.columns)
