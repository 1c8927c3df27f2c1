"""Integrity rules of the model, as data, and the jobs that check them.

Parquet enforces nothing, so every declared rule (required columns, row
rules, domains, primary and unique keys, foreign keys) is a Spark job that
counts violations.  Each table is scanned once per rule family with one
aggregate, and foreign keys are checked on distinct child references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tictrail.plans.model import Model

NOT_NULL = {
    "users": ["user_id", "user_name", "created_at", "consent_given"],
    "players": ["player_id", "user_id", "player_name"],
    "maps": ["map_id", "episode"],
    "sectors": ["sector_id", "map_id", "sector_code"],
    "games": ["game_id", "map_id", "state", "started_at"],
    "participants": ["participant_id", "game_id", "player_id", "joined_at"],
    "samples": ["participant_id", "tic", "pos_x", "pos_y", "pos_z", "registered_at"],
    "instruments": ["instrument_id", "name"],
    "questions": ["item_id", "instrument_id", "item_pos", "item_text"],
    "answers": ["answer_id", "user_id", "instrument_id", "ended_at"],
    "responses": ["response_id", "answer_id", "item_id", "score"],
}


def _outside(col: str, low: int, high: int) -> Column:
    return (F.col(col) < low) | (F.col(col) > high)


def row_rules() -> list[tuple[str, str, Column]]:
    """(table, rule, predicate true when broken); a null test is not broken."""
    return [
        ("users", "consent_true", ~F.col("consent_given")),
        ("maps", "episode_positive", F.col("episode") <= 0),
        ("maps", "width_positive", F.col("width") <= 0),
        ("maps", "length_positive", F.col("length") <= 0),
        ("games", "end_after_start", F.col("ended_at") <= F.col("started_at")),
        ("samples", "tic_positive", F.col("tic") <= 0),
        ("samples", "angle_range", (F.col("angle") < 0) | (F.col("angle") >= 360)),
        ("samples", "health_range", _outside("health", 0, 200)),
        ("samples", "armor_range", _outside("armor", 0, 200)),
        ("samples", "ammo_range", _outside("ammo", 0, 999)),
        ("instruments", "min_below_max", F.col("min_score") >= F.col("max_score")),
        ("questions", "item_pos_positive", F.col("item_pos") <= 0),
    ]


GENDERS = ["male", "female", "non_binary", "prefer_not_to_say"]
EXPERIENCE = ["beginner", "intermediate", "advanced", "expert"]
GAME_STATES = ["active", "finished", "abandoned"]
NAME_LIMIT = 64


def domain_rules() -> list[tuple[str, str, Column]]:
    """(table, column, predicate true when the value is outside its domain); nulls pass."""
    return [
        ("users", "gender", ~F.col("gender").isin(GENDERS)),
        ("users", "experience", ~F.col("experience").isin(EXPERIENCE)),
        ("games", "state", ~F.col("state").isin(GAME_STATES)),
        ("instruments", "name", F.length("name") > NAME_LIMIT),
        ("questions", "subscale", F.length("subscale") > NAME_LIMIT),
    ]


UNIQUE_KEYS = [
    ("users", ["user_id"]),
    ("users", ["user_name"]),
    ("players", ["player_id"]),
    ("players", ["user_id"]),
    ("players", ["player_name"]),
    ("maps", ["map_id"]),
    ("maps", ["episode", "map_code"]),
    ("sectors", ["sector_id"]),
    ("sectors", ["map_id", "sector_code"]),
    ("games", ["game_id"]),
    ("participants", ["participant_id"]),
    ("participants", ["game_id", "player_id"]),
    ("instruments", ["instrument_id"]),
    ("instruments", ["name"]),
    ("questions", ["item_id"]),
    ("questions", ["instrument_id", "item_pos"]),
    ("answers", ["answer_id"]),
    ("answers", ["user_id", "instrument_id"]),
    ("responses", ["response_id"]),
    ("responses", ["answer_id", "item_id"]),
]

# (child table, reference column, parent table, parent key column, on delete)
FOREIGN_KEYS = [
    ("players", "user_id", "users", "user_id", "cascade"),
    ("sectors", "map_id", "maps", "map_id", "restrict"),
    ("games", "map_id", "maps", "map_id", "restrict"),
    ("participants", "game_id", "games", "game_id", "cascade"),
    ("participants", "player_id", "players", "player_id", "restrict"),
    ("samples", "participant_id", "participants", "participant_id", "cascade"),
    ("questions", "instrument_id", "instruments", "instrument_id", "cascade"),
    ("answers", "user_id", "users", "user_id", "cascade"),
    ("answers", "instrument_id", "instruments", "instrument_id", "restrict"),
    ("responses", "answer_id", "answers", "answer_id", "cascade"),
    ("responses", "item_id", "questions", "item_id", "restrict"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counted(df: DataFrame, table: str, item_col: str, items: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate over `df` counting each item's predicate, as (table_name, item_col, violations)."""
    row = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_{i}") for i, (_, pred) in enumerate(items)])
    stacked = row.unpivot([], [f"_{i}" for i in range(len(items))], "_slot", "violations")
    names = F.create_map(*[x for i, (name, _) in enumerate(items) for x in (F.lit(f"_{i}"), F.lit(name))])
    return stacked.select(
        F.lit(table).alias("table_name"), names[F.col("_slot")].alias(item_col), F.col("violations").cast("long")
    )


def check_not_null(model: Model) -> DataFrame:
    """(table_name, column_name, violations) for the 40 required columns."""
    stored = model.stored_tables()
    return _union(
        [
            _counted(stored[t], t, "column_name", [(c, F.col(c).isNull()) for c in cols])
            for t, cols in NOT_NULL.items()
        ]
    )


def check_row_rules(model: Model) -> DataFrame:
    """(table_name, rule, violations) for the 12 row rules."""
    stored = model.stored_tables()
    by_table: dict[str, list] = {}
    for t, rule, pred in row_rules():
        by_table.setdefault(t, []).append((rule, pred))
    return _union([_counted(stored[t], t, "rule", items) for t, items in by_table.items()])


def check_domains(model: Model) -> DataFrame:
    """(table_name, column_name, violations) for enumerated domains and length limits."""
    stored = model.stored_tables()
    by_table: dict[str, list] = {}
    for t, col, pred in domain_rules():
        by_table.setdefault(t, []).append((col, pred))
    return _union([_counted(stored[t], t, "column_name", items) for t, items in by_table.items()])


def check_unique_keys(model: Model) -> DataFrame:
    """(table_name, key_columns, violations): rows minus distinct keys, over keys without nulls."""
    stored = model.stored_tables()
    parts = []
    for t, cols in UNIQUE_KEYS:
        complete = stored[t]
        for c in cols:
            complete = complete.where(F.col(c).isNotNull())
        dupes = complete.groupBy(*cols).count().agg(F.sum(F.col("count") - 1).alias("v"))
        parts.append(
            dupes.select(
                F.lit(t).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    return _union(parts)


def check_foreign_keys(model: Model) -> DataFrame:
    """(child, parent, violations): child rows whose non-null reference matches no parent key."""
    stored = model.stored_tables()
    parts = []
    for child, ref, parent, key, _ in FOREIGN_KEYS:
        refs = stored[child].where(F.col(ref).isNotNull()).groupBy(ref).count()
        orphans = refs.join(stored[parent].select(F.col(key).alias(ref)), ref, "left_anti")
        parts.append(
            orphans.agg(F.sum("count").alias("v")).select(
                F.lit(f"{child}.{ref}").alias("child"),
                F.lit(parent).alias("parent"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    return _union(parts)


def validate_model(model: Model) -> DataFrame:
    """Every rule family at once: (check, table_name, item, violations)."""
    return _union(
        [
            check_not_null(model).select(F.lit("not_null").alias("check"), "table_name", F.col("column_name").alias("item"), "violations"),
            check_row_rules(model).select(F.lit("row_rule").alias("check"), "table_name", F.col("rule").alias("item"), "violations"),
            check_domains(model).select(F.lit("domain").alias("check"), "table_name", F.col("column_name").alias("item"), "violations"),
            check_unique_keys(model).select(F.lit("unique_key").alias("check"), "table_name", F.col("key_columns").alias("item"), "violations"),
            check_foreign_keys(model).select(
                F.lit("foreign_key").alias("check"),
                F.split("child", r"\.")[0].alias("table_name"),
                F.concat("child", F.lit(" -> "), "parent").alias("item"),
                "violations",
            ),
        ]
    )
