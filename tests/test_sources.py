import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, lit

from playledger.sources.files import Folder
from playledger.sources.readers import read_validated_table, read_table
from playledger.sources.schemas import CONTENT, EVENTS, TABLES, USERS, SchemaMismatch
from playledger.sources.scratch import new_scratch_path, stage
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from tests.support import film, make_df, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_table_can_be_replaced_from_its_own_snapshot(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") * 10))
    assert to_sorted_tuples(table.read()) == [(0,), (10,), (20,)]
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_appending_named_part_is_idempotent(spark, table):
    table.append(spark.range(1), "monday")
    table.append(spark.range(5), "monday")
    table.append(spark.range(1), "tuesday")
    assert table.read().count() == 2
    table.put(spark.range(5), "monday")
    assert (table.read(only=["monday"]).count(), table.read().count()) == (5, 6)


def test_replace_parts_preserves_other_partitions(spark, table):
    table.replace(spark.range(4).withColumn("part", col("id") % 2), split_by="part")
    table.replace_parts(spark.range(7, 8).withColumn("part", lit(1)), split_by="part")
    assert to_sorted_tuples(table.read()) == [(0,), (2,), (7,)]


def test_table_resolves_latest_version(table):
    for version in range(20):
        table.publish(USERS.schema, {str(version): "elsewhere"})
        assert list(table.parts()) == [str(version)]


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.replace(spark.range(2))
    copied_df = Table(
        spark, shutil.copytree(table.location, str(tmp_path / "copy"))
    ).read()
    assert copied_df.count() == 2 and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_drop_soft_deletes_table_and_keeps_files(spark, table, tmp_path):
    table.replace(spark.range(2))
    files = set(tmp_path.rglob("*"))
    table.drop()
    assert not table.exists() and files <= set(tmp_path.rglob("*"))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"


def test_created_tables_are_empty_and_declare_their_constraints(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table(CONTENT).replace(make_df(spark, CONTENT, [film(1)]))
    warehouse.create_tables()
    assert all(warehouse.read(spec).isEmpty() for spec in TABLES)
    users_schema = warehouse.table(USERS).schema()
    events_schema = warehouse.table(EVENTS).schema()
    assert (
        users_schema["user_id"].metadata["primary_key"]
        and users_schema["is_active"].metadata["default"]
    )
    assert events_schema["session_id"].metadata["foreign_key"] == "sessions"
    assert events_schema["search_query"].metadata["max_length"] == 200


def test_read_table_accepts_warehouse_location(spark, awkward_dir):
    warehouse = Warehouse.copy_of(spark, awkward_dir, CONTENT)
    warehouse.table(CONTENT).append(make_df(spark, CONTENT, [film(77)]))
    original_df = read_table(spark, awkward_dir, CONTENT)
    added_df = read_table(spark, warehouse.location, CONTENT).exceptAll(original_df)
    assert to_sorted_tuples(added_df, "content_id") == [(77,)]


@pytest.mark.parametrize(
    ("alter", "complaint"),
    [
        (lambda df: df.drop("genre"), "genre should be string but is absent"),
        (
            lambda df: df.withColumn("genre", lit(1)),
            "genre should be string but is int",
        ),
        (
            lambda df: df.withColumn("stars", lit(1)),
            "stars should be absent but is int",
        ),
    ],
)
def test_read_validated_table_rejects_schema_mismatch(
    spark, tmp_path, alter, complaint
):
    alter(make_df(spark, CONTENT, [film(1)])).write.parquet(
        str(tmp_path / "films.parquet")
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        read_validated_table(spark, str(tmp_path), CONTENT)


def test_staged_dataframe_is_not_recomputed(spark):
    staged_df = stage(
        spark.range(5).select(expr("reflect('java.lang.System', 'nanoTime')"))
    )
    assert to_sorted_tuples(staged_df) == to_sorted_tuples(staged_df)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and second.startswith(checkpoint_dir)
