"""Tests for the table store, scratch tables, the catalog and CSV import/export."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coursepulse.operators.sampling import sample_table
from coursepulse.plans.tables import csv_roundtrip, rewrite_table
from coursepulse.quality.inventory import table_inventory
from coursepulse.sources import store as store_module
from coursepulse.sources.catalog import Database
from coursepulse.sources.exchange import read_csv, write_csv
from coursepulse.sources.scratch import (
    ScratchTable,
    materialize,
    scratch_scope,
    get_scratch_root,
    materialize_result,
)
from coursepulse.sources.store import Store
from tests.building import make_df
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import dies_when_publishing


def test_multi_table_commit_is_atomic(spark, store):
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
        commit.append("b", spark.range(2))
        commit.append("b", spark.range(3))
        assert commit.read("b").count() == 5
        assert not Store(spark, store.root).current().tables
    reopened = Store(spark, store.root)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 5)


def test_rewrite_is_atomic_and_readers_keep_their_snapshot(spark, store):
    snapshot_df = store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        rewrite_table(store, "t", lambda df: df.selectExpr("6 div (id - 2) AS id"))
    with dies_when_publishing():
        rewrite_table(store, "t", lambda df: df.limit(1))
    assert collect_sorted_rows(store.read("t")) == [(0,), (1,), (2,)]

    rewrite_table(store, "t", lambda df: df.filter("id > 1"))
    assert collect_sorted_rows(store.read("t")) == [(2,)]
    assert snapshot_df.count() == 3


def test_unused_folders_lists_old_versions_and_failed_commits(spark, store):
    store.replace("t", spark.range(3))
    stale_folders = store.current().folders("t")
    with dies_when_publishing(), store.commit() as failed_commit:
        failed_commit.replace("other", spark.range(1))
    with store.commit() as commit:
        commit.replace("t", spark.range(2))
        commit.upsert("t", spark.range(5), ["id"])
        commit.notes["model"] = commit.new_part("model")
        spark.range(1).write.parquet(f"{store.root}/{commit.notes['model']}")
    assert store.unused_folders() == failed_commit.folders("other") + stale_folders


def test_empty_appends_and_upserts_leave_no_folder(spark, store):
    store.replace("t", spark.range(3))
    folders = store.current().folders("t")
    with store.commit() as commit:
        commit.append("t", spark.range(0))
        commit.upsert("t", spark.range(0), ["id"])
    assert store.current().folders("t") == folders and not store.unused_folders()


def test_concurrent_commit_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as commit:
        commit.replace("t", spark.range(1))
        Store(spark, store.root).replace("t", spark.range(2))
    assert store.read("t").count() == 2


def test_missing_table_and_schema_mismatch_raise(spark, store):
    with pytest.raises(LookupError, match="No table"):
        store.read("t")
    assert store.read("t", if_absent=spark.range(0).schema).isEmpty()
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="holds"), store.commit() as commit:
        commit.append("t", spark.range(1).toDF("other"))


@pytest.mark.parametrize("initial_rows", [3, 20_000])
def test_upserts_match_dict_semantics(spark, store, monkeypatch, initial_rows):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    rng, expected = random.Random(1), {key: 0 for key in range(initial_rows)}
    store.replace("t", make_df(spark, expected.items(), "key long, value long"))
    initial_parts = store.current().tables["t"]["parts"]
    for step in range(1, 8):
        changes = {
            key: rng.choice([None, step, step]) for key in rng.sample(range(-4, 6), 5)
        }
        with store.commit() as commit:
            changes_df = make_df(spark, changes.items(), "key long, value long")
            commit.upsert("t", changes_df, ["key"], withdrawn=F.col("value").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(store.read("t")) == sorted(expected.items())
    table_metadata = store.current().tables["t"]
    assert len(table_metadata["changes"]) < 3
    # Small upserts never trigger a full rewrite of a large table.
    assert (table_metadata["parts"] == initial_parts) == (initial_rows > 3)


def test_paths_support_spaces_and_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "весна [2024] {a,b} 100%"))
    with store.commit() as commit:
        commit.append("t", spark.range(2))
        commit.append("t", spark.range(3))
    database = Database.new(spark)
    database.register("t", commit.folders("t"))
    assert store.read("t").count() == database.table("t").count() == 5
    assert sample_table(store.read("t"), 4).count() == 4


def test_inventory_lists_only_registered_tables(spark):
    database = Database.new(spark)
    spark.range(9).createOrReplaceTempView("not_stored")
    assert table_inventory(database).isEmpty()
    database.create_table("some", spark.range(4))
    database.create_table("none", spark.range(0))
    assert collect_sorted_rows(table_inventory(database)) == [("none", 0), ("some", 4)]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        database.create_table("some", spark.range(1))


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope():
        outer_dir = get_data_dir(materialize(spark.range(3)))
        with scratch_scope():
            inner_dir = get_data_dir(materialize(spark.range(3)))
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()
    assert unscoped_dir.parent == Path(urlparse(get_scratch_root(spark)).path)


def test_scratch_table_computes_aggregates_in_the_write_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("totals", "one write")
    try:
        scratch_table = ScratchTable(
            spark.range(10), total=F.sum("id"), largest=F.max("id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (scratch_table.count, scratch_table.totals) == (
        10,
        {"total": 45, "largest": 9},
    )
    assert len(sc.statusTracker().getJobIdsForGroup("totals")) == 1
    assert ScratchTable(spark.range(0), total=F.sum("id")).totals == {"total": None}


def test_materialized_result_outlives_intermediate_scratch_tables(spark):
    intermediate_dfs = []

    def build_doubled_ids(count):
        intermediate_dfs.append(materialize(spark.range(count)))
        return intermediate_dfs[0].select((F.col("id") * 2).alias("id"))

    def files_exist(df):
        return any(Path(urlparse(file).path).exists() for file in df.inputFiles())

    with scratch_scope():
        result = materialize_result(build_doubled_ids, 3).rows
        assert not files_exist(intermediate_dfs[0]) and collect_sorted_rows(result) == [
            (0,),
            (2,),
            (4,),
        ]
    assert not files_exist(result)


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_csv_roundtrip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    # Generate random strings from characters that commonly break CSV parsers.
    alphabet = [
        *"\",' \\\t\r\n#aя",
        *map(chr, (0, 0x85, 0x2028, 0xFEFF, 0xFFFF, 0x1F600)),
    ]

    def random_text():
        return rng.choice([None, "".join(rng.choices(alphabet, k=rng.randint(0, 5)))])

    values = [
        (rng.choice([None, -(2**63), 7]), random_text(), random_text())
        for _ in range(20_000)
    ]
    df = make_df(
        spark, [*values, (1, "x" * 100_000, "\\N")], "id long, a string, b string"
    )
    assert_results_equal(
        csv_roundtrip(df, str(tmp_path / "csv"), Database.new(spark), "t"), df
    )


def test_write_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    df = make_df(
        spark, [(None, "", ' a"b', "1,5")], "n string, e string, q string, c string"
    )
    write_csv(df.coalesce(1), str(tmp_path / "csv"))
    (file,) = (tmp_path / "csv").glob("*.csv")
    assert file.read_text() == 'n,e,q,c\n,""," a""b","1,5"\n'


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "broken.csv").write_text("id\n1\nx\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), spark.range(0).schema).collect()
