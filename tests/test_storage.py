"""Sinks, catalog tables and row-level changes on small tables built in the tests."""

import datetime as dt
from decimal import Decimal
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paysift.session import work_path
from paysift.sources import changes, sinks
from paysift.sources.tables import read_database

ROWS = [(1, "a", "2026-04-01", 10), (2, None, "2026-04-01", -5), (3, "DECLINED", "2026-04-02", None),
        (4, "PENDING", "2026-04-03", 7), (4, "PENDING", "2026-04-03", 7)]
SCHEMA = "id int, status string, day string, amount int"


@pytest.fixture()
def namespace(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{work_path(spark, name)}'")
    return name


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_and_append_parquet(spark):
    path = work_path(spark, "folder")
    first = spark.createDataFrame([(1, "first")], "id int, value string")
    second = spark.createDataFrame([(2, "second"), (3, "third")], "id int, value string")
    sinks.overwrite_parquet(first, path)
    sinks.overwrite_parquet(second, path)
    assert _rows(spark.read.parquet(path)) == [(2, "second"), (3, "third")]
    sinks.append_parquet(second, path)
    assert spark.read.parquet(path).count() == 4


def test_create_refuses_existing_and_replace_changes_schema(spark, namespace):
    name = f"{namespace}.catalog"
    sinks.create_table(spark.createDataFrame([("CARD", 1)], "m string, bps int"), name)
    with pytest.raises(Exception):
        sinks.create_table(spark.createDataFrame([("X", 2)], "m string, bps int"), name)
    assert _rows(spark.table(name)) == [("CARD", 1)]
    sinks.replace_table(spark.createDataFrame([("u1", "é")], "user_id string, name string"), name)
    assert spark.table(name).columns == ["user_id", "name"] and _rows(spark.table(name)) == [("u1", "é")]


def test_append_table_matches_names_and_needs_table(spark, namespace):
    name = f"{namespace}.pay"
    sinks.create_table(spark.createDataFrame([(1, "a")], "id int, s string"), name)
    sinks.append_table(spark, spark.createDataFrame([("b", 2)], "s string, id int"), name)
    assert _rows(spark.table(name)) == [(1, "a"), (2, "b")]
    with pytest.raises(AnalysisException):
        sinks.append_table(spark, spark.createDataFrame([(1,)], "id int"), f"{namespace}.missing")


def test_write_dual_guards(spark, namespace):
    as_of = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    table, path = f"{namespace}.dual", work_path(spark, "dual")
    data = spark.createDataFrame([(1, "x")], "id int, v string")
    assert sinks.write_dual(spark, data, table, path, as_of)
    assert _rows(spark.table(table)) == _rows(spark.read.parquet(path))
    empty = spark.createDataFrame([], "id int, v string")
    assert not sinks.write_dual(spark, empty, table, path, as_of)
    assert spark.table(table).count() == 1 and spark.read.parquet(path).count() == 1
    assert not sinks.write_dual(spark, data, "  ", "", as_of)
    only_path = work_path(spark, "dual_only")
    assert sinks.write_dual(spark, data, "", only_path, as_of)
    assert spark.read.parquet(only_path).first()["ingested_at"] is not None


def _partitioned(spark, namespace):
    name = f"{namespace}.parts"
    spark.createDataFrame(ROWS, SCHEMA).write.partitionBy("day").format("parquet").saveAsTable(name)
    return name


def test_overwrite_partitions_keeps_others(spark, namespace):
    name = _partitioned(spark, namespace)
    new = spark.createDataFrame([(9, "REWRITTEN", "2026-04-01", 1)], SCHEMA)
    sinks.overwrite_partitions(spark, new, name)
    got = _rows(spark.table(name).select("id", "status", "day"))
    assert got == [(3, "DECLINED", "2026-04-02"), (4, "PENDING", "2026-04-03"), (4, "PENDING", "2026-04-03"),
                   (9, "REWRITTEN", "2026-04-01")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_update_rows_uses_old_values_and_skips_null(spark, namespace):
    name = f"{namespace}.plain"
    sinks.create_table(spark.createDataFrame(ROWS, SCHEMA), name)
    changes.update_rows(spark, name, "amount > 0", {"amount": "amount * 2", "status": "CAST(amount AS STRING)"})
    got = _rows(spark.table(name).select("id", "status", "amount"))
    assert got == [(1, "10", 20), (2, None, -5), (3, "DECLINED", None), (4, "7", 14), (4, "7", 14)]
    changes.update_rows(spark, name, "id = 1", {"status": "'x'"})
    changes.update_rows(spark, name, "id = 1", {"status": "'x'"})
    assert _rows(spark.table(name).where("id = 1").select("status")) == [("x",)]


def test_update_in_partitioned_table(spark, namespace):
    name = _partitioned(spark, namespace)
    changes.update_rows(spark, name, "status = 'PENDING'", {"status": "'COMPLETED'"})
    got = _rows(spark.table(name).select("id", "status", "day"))
    assert got == [(1, "a", "2026-04-01"), (2, None, "2026-04-01"), (3, "DECLINED", "2026-04-02"),
                   (4, "COMPLETED", "2026-04-03"), (4, "COMPLETED", "2026-04-03")]


def test_delete_rows_null_condition_and_emptied_partition(spark, namespace):
    name = _partitioned(spark, namespace)
    changes.delete_rows(spark, name, "status = 'DECLINED' OR amount < 0")
    got = _rows(spark.table(name).select("id", "day"))
    assert got == [(1, "2026-04-01"), (4, "2026-04-03"), (4, "2026-04-03")]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    assert "day=2026-04-02" not in parts
    changes.delete_rows(spark, name, "status = 'DECLINED' OR amount < 0")
    assert spark.table(name).count() == 3


def test_upsert_rows(spark, namespace):
    name = f"{namespace}.keyed"
    sinks.create_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), name)
    changes.upsert_rows(spark, name, spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string"), ["id"])
    assert _rows(spark.table(name)) == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(ValueError):
        changes.upsert_rows(spark, name, spark.createDataFrame([(5, "x"), (5, "y")], "id int, v string"), ["id"])


def test_partitioned_write_reads_null_and_odd_keys(spark):
    path = work_path(spark, "partitioned")
    rows = [(1, "M/1 x", dt.date(2026, 4, 1)), (2, None, dt.date(2026, 4, 1)), (3, "M=é%", dt.date(2026, 4, 2))]
    sinks.write_partitioned(spark.createDataFrame(rows, "id int, m string, d date"), path, ["d", "m"])
    back = spark.read.schema("id int, d date, m string").parquet(path)
    assert _rows(back.select("id", "m", "d")) == rows


def test_many_partitions_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sinks, "PARTITIONS_PER_TASK", 10)
    path = work_path(spark, "many_partitions")
    rows = [(k, None if k % 20 == 0 else f"M{k % 20}", dt.date(2026, 4, 1 + k % 3)) for k in range(240)]
    sinks.write_many_partitions(spark.createDataFrame(rows, "id int, m string, d date"), path, ["d", "m"], ["id"])
    back = spark.read.schema("id int, d date, m string").parquet(path)
    assert sorted(map(tuple, back.select("id", "m", "d").collect())) == rows
    files = [f.split("/part-") for f in back.inputFiles()]
    assert len({name[:5] for _, name in files}) >= 5
    assert len({folder for folder, _ in files}) == 60 and len(files) < 70


def test_read_database_in_parallel(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(f"M{i}", None if i % 3 == 0 else f" name {i} é ", dt.date(2024, 1, 1) + dt.timedelta(days=i))
            for i in range(40)]
    df = spark.createDataFrame(rows, "merchant_id string, merchant_name string, onboard_date date")
    df.write.format("jdbc").option("url", url).option("dbtable", "M").option("driver", props["driver"]).save()
    one = read_database(spark, url, "M", props)
    many = read_database(spark, url, "M", props, "onboard_date", "2024-01-05", "2024-01-20", 5)
    assert many.rdd.getNumPartitions() == 5
    assert _rows(one) == _rows(many) == sorted(rows)
    assert _rows(many.where(F.col("MERCHANT_NAME").isNull())) == sorted(r for r in rows if r[1] is None)


def test_conform_renames_casts_and_fills(spark):
    from pyspark.sql import types as T

    from paysift.sources.tables import conform

    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(12, 2)),
                           T.StructField("note", T.StringType())])
    raw = spark.createDataFrame([("7", "12.5", "x"), ("8", "abc", "y")], "ident string, amt string, extra string")
    got = conform(raw, target, {"id": "ident", "amount": "amt"})
    assert got.schema == target
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(7, Decimal("12.50"), None),
                                                              (8, None, None)]


def test_update_swaps_columns_from_old_values(spark, namespace):
    name = f"{namespace}.swap"
    sinks.create_table(spark.createDataFrame([(1, "a", "b"), (2, "c", None)], "id int, x string, y string"), name)
    changes.update_rows(spark, name, "true", {"x": "y", "y": "x"})
    assert _rows(spark.table(name)) == [(1, "b", "a"), (2, None, "c")]


def test_overwrite_partitions_with_empty_input_changes_nothing(spark, namespace):
    name = _partitioned(spark, namespace)
    before = _rows(spark.table(name))
    sinks.overwrite_partitions(spark, spark.createDataFrame([], SCHEMA), name)
    assert _rows(spark.table(name)) == before


def test_delete_that_empties_several_partitions(spark, namespace):
    name = _partitioned(spark, namespace)
    changes.delete_rows(spark, name, "day IN ('2026-04-01', '2026-04-03')")
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["day=2026-04-02"]
    assert _rows(spark.table(name).select("id")) == [(3,)]
