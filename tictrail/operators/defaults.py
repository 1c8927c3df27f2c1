"""Completion of new model rows that leave columns out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail import schemas


def default_values(load_ts: datetime) -> dict[str, dict[str, object]]:
    """Per table, the value of each column that has a default."""
    return {
        "users": {"created_at": load_ts, "consent_given": False},
        "games": {"state": "active", "started_at": load_ts},
        "participants": {"joined_at": load_ts},
        "samples": {"pos_z": 0.0, "registered_at": load_ts},
        "answers": {"ended_at": load_ts},
    }


def apply_defaults(table: str, rows: DataFrame, load_ts: datetime) -> DataFrame:
    """The rows with all columns of the model table, in its order.

    A column that the rows leave out gets its default, or null without one.  A
    null that the rows supply stays null, for the integrity checks to find.
    """
    defaults = default_values(load_ts).get(table, {})
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in schemas.MODEL_TABLES[table].fields
        ]
    )
