"""Differences between the telemetry feed and the samples that a model stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.operators.sequence import CHUNK, chunked
from tictrail.plans.model import Model
from tictrail.schemas import MEASURES, SESSION_KEY


def unmatched_samples(feed: DataFrame, model: Model) -> DataFrame:
    """(session, missing_samples, extra_samples) of the sessions whose feed rows and stored samples differ.

    Rows are matched one to one by their twelve measurements, null equal to null
    and NaN to NaN, so repeats count.  Both sides are partitioned by (session,
    tic chunk) and compared there, so a huge session spreads over many tasks and
    the rows of clean_feed, which are partitioned that way, are not shuffled again.
    """
    key = [*SESSION_KEY, CHUNK, *MEASURES]
    fed = chunked(feed).select(*key, F.lit(1).alias("_side"))
    sessions = model.samples.join(model.session_keys(), "participant_id").select(*SESSION_KEY, *MEASURES)
    stored = chunked(sessions).select(*key, F.lit(-1).alias("_side"))
    surplus = fed.unionByName(stored).groupBy(*key).agg(F.sum("_side").alias("_more")).where("_more != 0")
    return surplus.groupBy(*SESSION_KEY).agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("missing_samples"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("extra_samples")
    )
