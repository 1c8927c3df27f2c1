"""Deletes that follow the model's foreign-key actions.

Deleting a row deletes its cascade children transitively (a user's player,
sheets and their scores; a game's participants and their samples; an
instrument's questions).  The delete is refused as a whole when a row to
delete is still referenced through a restricting key by a row that stays.
Row sets travel as DataFrames of keys: semi-joins find them, anti-joins
remove them, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.operators.integrity import FOREIGN_KEYS
from tictrail.plans.model import Model
from tictrail.schemas import MODEL_TABLES

PRIMARY_KEY = {name: schema.fields[0].name for name, schema in MODEL_TABLES.items()}


class DeleteRefused(RuntimeError):
    pass


@dataclass(frozen=True)
class DeletePlan:
    """Keys to delete per table (single-column DataFrames named as the table's primary key)."""

    doomed: dict[str, DataFrame]


def plan_delete(model: Model, table: str, keys: DataFrame) -> DeletePlan:
    """Rows of `table` whose primary key is in `keys` (one column), with their cascade closure."""
    stored = model.stored_tables()
    pk = PRIMARY_KEY[table]
    start = stored[table].select(pk).join(keys.select(F.col(keys.columns[0]).alias(pk)).distinct(), pk, "left_semi")
    doomed: dict[str, DataFrame] = {table: start}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for child, ref, par, _, action in FOREIGN_KEYS:
            if par != parent or action != "cascade":
                continue
            cpk = PRIMARY_KEY[child]
            rows = doomed[parent].select(F.col(PRIMARY_KEY[parent]).alias(ref))
            # Samples have no id of their own: they go by participation, one key for all samples of it.
            if cpk != ref:
                rows = stored[child].join(rows, ref, "left_semi").select(cpk)
            doomed[child] = doomed[child].unionByName(rows).distinct() if child in doomed else rows
            frontier.append(child)
    return DeletePlan(doomed)


def restrict_violations(model: Model, plan: DeletePlan) -> list[tuple[str, str, str]]:
    """Restricting references from surviving rows to rows being deleted (child, ref, parent)."""
    stored = model.stored_tables()
    found = []
    for child, ref, parent, _, action in FOREIGN_KEYS:
        if action != "restrict" or parent not in plan.doomed:
            continue
        survivors = stored[child]
        if child in plan.doomed:
            survivors = survivors.join(plan.doomed[child], PRIMARY_KEY[child], "left_anti")
        hits = survivors.join(plan.doomed[parent].select(F.col(PRIMARY_KEY[parent]).alias(ref)), ref, "left_semi")
        if hits.limit(1).count() > 0:
            found.append((child, ref, parent))
    return found


def apply_delete(model: Model, plan: DeletePlan) -> Model:
    changed = {}
    for name, keys in plan.doomed.items():
        changed[name] = model.table(name).join(keys, PRIMARY_KEY[name], "left_anti")
    return model.with_tables(**changed)


def delete_with_rules(model: Model, table: str, keys: DataFrame) -> Model:
    """The model without the chosen rows and their cascade children; raises DeleteRefused if restricted."""
    plan = plan_delete(model, table, keys)
    blocked = restrict_violations(model, plan)
    if blocked:
        raise DeleteRefused(f"delete from {table} refused: still referenced by {blocked}")
    return apply_delete(model, plan)


def changed_tables(plan: DeletePlan) -> Iterable[str]:
    return plan.doomed.keys()
