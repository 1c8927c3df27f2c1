"""The CSV form of the staging: read by position, lossless, and failing on records that do not fit."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same_rows
from tictrail import schemas
from tictrail.operators import cleaning
from tictrail.plans import flows
from tictrail.sources.snapshots import SnapshotStore
from tictrail.sources.tables import read_telemetry_csv, write_telemetry_csv

HEADER = "player_name,episode,map_code,celda,tic,pos_x,pos_y,pos_z,angle,momentum_x,momentum_y,momentum_z,fov,health,armor,ammo\n"
GOOD = 'ana,1,E1M2,"(0,0)",1,0,0,0,,,,,90,100,0,50'
#: Made-up texts that CSV readers tend to change.
TEXTS = ["", " ", " a ", '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\\", '\\"', "a\\", "null", "NULL", "\\N", "#x", "é \U0001f600", "\t", "'", "﻿", " ", None]


def test_csv_reads_by_position(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(HEADER + GOOD + '\nbob,3,E3M2,"(0,-2)",5,0,-500,0,10.5,1,2,0,90,,,\n')
    rows = read_telemetry_csv(spark, str(path)).collect()
    assert [(r["player_name"], r["source_cell"], r["tic"], r["health"]) for r in rows] == [("ana", "(0,0)", 1, 100), ("bob", "(0,-2)", 5, None)]
    report = {r["rule"]: r["violations"] for r in cleaning.validate_staging(read_telemetry_csv(spark, str(path))).collect()}
    assert set(report.values()) == {0}


@pytest.mark.parametrize("bad", [GOOD.replace(",1,E1M2", ",one,E1M2"), GOOD.replace(",1,E1M2", ",1.5,E1M2"), GOOD + ",7", GOOD.removesuffix(",50"), "ana", GOOD.replace(",90,", ",x,")])
def test_record_that_does_not_fit_fails_the_load(spark, tmp_path, bad):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    (tmp_path / "good.csv").write_text(f"{HEADER}{GOOD}\n")
    flows.load_staging_csv(store, str(tmp_path / "good.csv"))
    (tmp_path / "bad.csv").write_text(f"{HEADER}{GOOD}\n{bad}\n{GOOD}\n")
    with pytest.raises(Exception):
        read_telemetry_csv(spark, str(tmp_path / "bad.csv")).collect()
    with pytest.raises(Exception):
        flows.load_staging_csv(store, str(tmp_path / "bad.csv"))
    assert SnapshotStore(spark, store.root).read("staging").count() == 1


def test_header_only_csv_is_empty(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text(HEADER)
    assert read_telemetry_csv(spark, str(path)).count() == 0


def test_every_value_survives_the_round_trip(spark, tmp_path):
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, math.nan, math.inf, -math.inf, 1 / 3, 1e16, None]
    rows = []
    for i, text in enumerate(TEXTS):
        x = numbers[i % len(numbers)]
        rows += [(text, 1, text, "c", -5, x, x, x, x, x, x, x, x, None, 2**31 - 1, i)] * 2
    rows.append((None,) * 16)
    staging = spark.createDataFrame(rows, schemas.STAGING)
    write_telemetry_csv(staging, str(tmp_path / "one"))
    once = read_telemetry_csv(spark, str(tmp_path / "one"))
    assert_same_rows(once.collect(), rows, rel=0, abs_=0)
    write_telemetry_csv(once, str(tmp_path / "two"))
    assert_same_rows(read_telemetry_csv(spark, str(tmp_path / "two")).collect(), rows, rel=0, abs_=0)
