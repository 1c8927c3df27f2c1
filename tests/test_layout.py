"""The cell-clustered layout answers the cell probe with pushed-down filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from tictrail import jobs
from tictrail.operators import cells
from tictrail.plans import flows


def test_layout_probe_matches_and_pushes_filters(spark, sf001, tmp_path):
    m = jobs.game_model(spark, sf001)
    layout = flows.write_cell_layout(m.samples, str(tmp_path / "layout"))
    assert layout.count() == m.samples.count()
    stored = spark.read.parquet(str(tmp_path / "layout" / "by_cell"))
    e3m2 = m.participants.join(m.maps.where(F.col("map_code") == "E3M2").select("map_id"), ["map_id"], "left_semi") if "map_id" in m.participants.columns else (
        m.participants.where(F.col("map_code") == "E3M2")
    )
    probe = cells.probe_layout(stored, e3m2, 0, -2)
    plan = probe._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cell_x), IsNotNull(cell_y), EqualTo(cell_x,0), EqualTo(cell_y,-2)" in plan
    assert [tuple(r) for r in probe.collect()] == [tuple(r) for r in jobs.cell_probe(spark, sf001).collect()]
