"""Readers: footprints bound by column name, the checked zone catalog, snapshots."""

import os
import tempfile

import pytest

from zonalytics.sources.buildings import buildings_scan
from zonalytics.sources.storage import PartedTable, latest_snapshot, read_latest, write_snapshot
from zonalytics.sources.zones import zone_catalog


def write_csv(text):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(text)
    return folder


def test_csv_columns_bound_by_name(spark):
    # Made-up rows with the measures out of order, an extra column, NaN and a swapped point.
    folder = write_csv("confidence,full_plus_code,longitude,latitude,area_in_meters\n"
                       "0.9,5843F38R+CG,-58.9,-27.3,12.5\nNaN,x,-58.8,,0\n1.5,y,-27.3,-58.9,-3\n")
    rows = buildings_scan(spark, folder, fmt="csv").collect()
    assert [tuple(r) for r in rows][0] == (-27.3, -58.9, 12.5, 0.9, True)
    assert rows[1]["usable"] is False and rows[1]["confidence"] != rows[1]["confidence"]
    assert (rows[2]["latitude"], rows[2]["confidence"], rows[2]["area"]) == (-58.9, 1.5, -3.0)


def test_missing_measure_or_source_fails(spark):
    folder = write_csv("latitude,longitude,confidence\n1,2,0.5\n")
    with pytest.raises(ValueError):
        buildings_scan(spark, folder, fmt="csv")
    with pytest.raises(Exception):
        buildings_scan(spark, os.path.join(tempfile.mkdtemp(), "absent"))


def test_catalog_validity_and_unique_ids(spark):
    folder = tempfile.mkdtemp()
    rows = [("Z1", 0.0, 1.0, 0.0, 1.0, 1.0), ("Z2", 1.0, 0.0, 0.0, 1.0, 1.0), ("Z3", 0.0, 1.0, 0.0, 1.0, 0.0),
            ("Z4", float("nan"), 1.0, 0.0, 1.0, 2.0)]
    schema = "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ok")
    valid = {r["zone_id"]: r["valid"] for r in zone_catalog(spark, f"{folder}/ok").collect()}
    assert valid == {"Z1": True, "Z2": False, "Z3": False, "Z4": False}
    spark.createDataFrame(rows + [rows[0]], schema).write.parquet(f"{folder}/dup")
    with pytest.raises(ValueError):
        zone_catalog(spark, f"{folder}/dup")


def test_snapshots_replace_without_overwriting(spark):
    table = os.path.join(tempfile.mkdtemp(), "t")
    first = write_snapshot(spark.range(3), table)
    second = write_snapshot(spark.range(5), table)
    assert latest_snapshot(spark, table) == second and first != second
    assert read_latest(spark, table).count() == 5 and spark.read.parquet(first).count() == 3


def test_replacing_a_part_leaves_the_others_alone(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), "zone")
    rows = lambda *pairs: spark.createDataFrame(pairs, "zone string, n int")
    assert table.read() is None and table.folders() == {}
    table.replace(rows(("a b/c", 1), ("01", 2), ("x", 3)))
    before = table.folders()
    table.replace(rows(("01", 5), ("01", 6)), ["01", "x"])
    after = table.folders()
    assert after["a b/c"] == before["a b/c"] and after["01"] != before["01"] and "x" not in after
    assert sorted(map(tuple, table.read().select("zone", "n").collect())) == [("01", 5), ("01", 6), ("a b/c", 1)]
    assert sorted(r.n for r in table.read_folders(before).collect()) == [1, 2, 3]
    assert [r.n for r in table.read(["a b/c"]).collect()] == [1]


def test_filter_on_a_stored_partition_reads_only_its_rows(spark):
    from zonalytics.session import cut_lineage

    from .test_plans import executed

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, kind string")
    stored = cut_lineage(rows, partition_by="kind").filter("kind = 'a'")
    assert sorted(stored.collect()) == [(1, "a"), (3, "a")]
    assert "kind" in executed(stored).split("PartitionFilters: [")[1].split("]")[0]
    assert cut_lineage(rows.limit(0), partition_by="kind").collect() == []
