"""The staging rules: what a telemetry row must satisfy to enter the model.

Rules are data: one ordered list drives the validation report, the
quarantine and the clean feed, in batch and in streaming alike.  A rule on
a null value is not broken, except the rules that demand a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tictrail.functions.grid import is_finite

REQUIRED = ["player_name", "episode", "map_code", "source_cell", "tic", "pos_x", "pos_y", "pos_z"]
POSITIONS = ["pos_x", "pos_y", "pos_z"]


def _outside(col: str, low: int, high: int) -> Column:
    c = F.col(col)
    return (c < low) | (c > high)


def staging_rules() -> list[tuple[str, Column]]:
    """(rule name, predicate that is true when the row breaks the rule), in report order."""
    rules = [(f"{c}_null", F.col(c).isNull()) for c in REQUIRED]
    not_finite = None
    for c in POSITIONS:
        broken = F.col(c).isNotNull() & ~is_finite(c)
        not_finite = broken if not_finite is None else (not_finite | broken)
    rules += [
        ("position_not_finite", not_finite),
        ("episode_positive", F.col("episode") <= 0),
        ("tic_positive", F.col("tic") <= 0),
        ("angle_range", (F.col("angle") < 0) | (F.col("angle") >= 360)),
        ("health_range", _outside("health", 0, 200)),
        ("armor_range", _outside("armor", 0, 200)),
        ("ammo_range", _outside("ammo", 0, 999)),
    ]
    return [(name, F.coalesce(pred, F.lit(False))) for name, pred in rules]


def broken_rules() -> Column:
    """Array of the names of the rules a row breaks; empty for a valid row."""
    flags = [F.when(pred, F.lit(name)) for name, pred in staging_rules()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def is_valid() -> Column:
    """True when the row breaks no staging rule."""
    ok = None
    for _, pred in staging_rules():
        ok = ~pred if ok is None else (ok & ~pred)
    return ok
