"""Tests for versioned tables, the current reports table, and shared scratch storage."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from beatbook.operators.relational import create_small_dataframe
from beatbook.sources.folders import Folder, get_shared_root, workspace
from beatbook.sources.published import publish, get_published_path
from beatbook.sources.versioned import VersionedTable
from beatbook.warehouse import current
from beatbook.warehouse.current import ReportCounts, ReportTable
from tests import builders
from tests.builders import collect_tuples
from tests.counters import counting_rows

SCHEMA = "name string, n bigint"


def rows(spark, values: dict):
    return create_small_dataframe(spark, list(values.items()), SCHEMA)


def test_failed_write_leaves_the_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.version == -1 and table.read().collect() == []
    table.replace(rows(spark, {"a": 1}))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'b', raise_error('power cut')) AS name", "id AS n"
    )
    with pytest.raises(Exception, match="power cut"):
        table.replace(failing_df)
    assert table.version == 0 and collect_tuples(table.read()) == [("a", 1)]


def test_writing_same_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1, 0):
        table.add(rows(spark, {"a": version}), version)
    assert sorted(collect_tuples(table.read())) == [("a", 0), ("a", 1)]


def test_version_order_is_preserved_across_marker_directories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=("name",))
    for version in (9, 99, 100, 1000):
        table.add(rows(spark, {"a": version, f"only {version}": 1}), version)
    assert table.version == 1000
    assert dict(table.read(500).collect()) == {
        "a": 100,
        "only 9": 1,
        "only 99": 1,
        "only 100": 1,
    }


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ("name",), live="n > 0", compact_after=3
    )
    changes = [
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"a": 0},
        {None: 3, "b": 0},
        {"a": 4},
        {"c": 5},
    ]
    snapshots, state = [], {}
    for change in changes:
        table.add(rows(spark, change))
        state = {name: n for name, n in (state | change).items() if n}
        snapshots.append(state)
    assert [
        dict(table.read(version).collect()) for version in range(len(changes))
    ] == snapshots
    assert dict(table.added_since(3).collect()) == {"a": 4, "c": 5}
    assert collect_tuples(
        table.read(4, among=rows(spark, {"a": 0, "b": 0}).select("name"))
    ) == [("a", 4)]


def test_small_deltas_are_compacted_without_full_rewrite(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ("name",), live="n > 0", compact_after=2
    )
    state = {str(i): 1 for i in range(100)}
    table.replace(rows(spark, state))
    for change in ({"0": 0}, {"1": 2}, {"1": 3, "new": 4}):
        table.add(rows(spark, change))
        state = {name: n for name, n in (state | change).items() if n}
    assert dict(table.read().collect()) == state
    assert dict(table.added_since(2).collect()) == {"1": 3, "new": 4}
    assert [
        len(list(tmp_path.glob(f"commit=*-{kind}-*"))) for kind in ("full", "merged")
    ] == [1, 2]


def test_initial_load_shuffles_once_and_rerun_reads_no_rows(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), fields=["category"])
    reports_df = spark.range(10_000).selectExpr(
        "id * 100 AS report_id", "string(id % 7) AS category"
    )
    with counting_rows(spark) as initial_metrics:
        table.start_from(reports_df)
    with counting_rows(spark) as rerun_metrics:
        table.start_from(reports_df)
    assert table.read().count() == 10_000
    assert 10_000 <= initial_metrics["shuffled"] < 11_000 and rerun_metrics["read"] == 0


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [
            (1, "A"),
            (1, "B"),
            (1, None),
            (2, ""),
            (None, "A"),
            (None, None),
            (-(2**63), "A"),
        ],
    ],
)
def test_initial_load_drops_only_exact_duplicates(spark, tmp_path, stored):
    table = ReportTable(spark, str(tmp_path), fields=["category"])
    table.start_from(
        create_small_dataframe(spark, stored * 3, "report_id bigint, category string")
    )
    assert Counter(collect_tuples(table.read().drop("last_update_id"))) == Counter(
        stored
    )


@pytest.mark.parametrize(
    ("report_id", "reports"),
    [
        ("xxhash64(id)", 600_000),
        ("shiftleft(id, 24)", 600_000),
        ("greatest(id, 400000)", 200_000),
    ],
    ids=["scattered ids", "one bucket", "copies of one report"],
)
def test_initial_load_bounds_partition_size_and_file_count(spark, report_id, reports):
    ids_df = spark.range(600_000).selectExpr(f"{report_id} AS report_id")
    bucketed_df = current._repartition_by_bucket(
        ids_df.select("*", current.report_bucket())
    )
    agg_exprs = (count("*"), count_distinct("bucket"))
    _, sizes, file_counts = zip(
        *bucketed_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
    )
    assert sum(sizes) == reports and max(sizes) <= 250_000
    assert sum(file_counts) < 256 + len(sizes)


def test_single_row_merge_reads_only_the_matching_bucket(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path / "reports"), fields=["category"])
    counts = ReportCounts(
        table, str(tmp_path / "counts"), {"category": col("category")}
    )
    table.start_from(
        spark.range(0, 10**6, 1000).selectExpr("id AS report_id", "'A' AS category")
    )
    counts.refresh()
    data_files = tmp_path.glob("reports/*/*/*.parquet")
    other_bucket_files = [path for path in data_files if path.parent.name != "bucket=7"]
    for path in other_bucket_files:
        path.write_bytes(b"unreadable")
    batch = [
        {"report_id": 500_000, "category": "B", "changed_at": datetime(2016, 1, 1)}
    ]
    table.merge(builders.make_updates(spark, batch))
    counts.refresh()
    assert len(other_bucket_files) == 15 and dict(counts.read().collect()) == {
        "A": 999,
        "B": 1,
    }


def test_publish_failure_between_renames_preserves_previous_output(
    spark, tmp_path, monkeypatch
):
    publish(rows(spark, {"a": 1}), str(tmp_path))
    original_move = Folder.move

    def fail_on_second_rename(folder, name, *args):
        if name != "current":
            raise OSError("power cut")
        original_move(folder, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move", fail_on_second_rename)
        publish(rows(spark, {"b": 2}), str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(get_published_path(spark, str(tmp_path)))
    ) == [("a", 1)]
    assert collect_tuples(publish(rows(spark, {"c": 3}), str(tmp_path))) == [("c", 3)]


def test_workspace_cleans_up_only_its_own_tables(spark):
    root = Folder(spark, get_shared_root(spark))
    original_conf = spark.conf.getAll
    with workspace(spark, "outer") as materialize_outer:
        outer_df = materialize_outer(spark.range(3))
        with pytest.raises(ZeroDivisionError), workspace(
            spark, "inner"
        ) as materialize_inner:
            materialize_inner(outer_df).count() / 0
        assert outer_df.count() == 3
    assert not [name for name in root.names() if name.startswith(("outer", "inner"))]
    assert spark.conf.getAll == original_conf


def test_superseded_lists_commits_unused_by_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, {"a": 1}))
    [first_commit] = tmp_path.glob("commit=*")
    table.replace(rows(spark, {"a": 2}))
    table.add(rows(spark, {"b": 3}))
    assert table.superseded() == [str(first_commit)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    def make_update(
        update_id: int, report_id: int, day: int, category: str | None, kind="upsert"
    ) -> dict:
        values = (update_id, report_id, datetime(2010, 1, day), category, kind)
        return dict(
            zip(
                ("update_id", "report_id", "changed_at", "category", "change_kind"),
                values,
            )
        )

    batches = [
        [
            make_update(1, 1, 5, None, "delete"),
            make_update(2, 2, 1, None, "delete"),
            make_update(3, 3, 2, "LOST TIE"),
        ],
        [make_update(4, 1, 4, "TOO OLD"), make_update(5, 2, 2, "REVIVED")],
        [
            make_update(6, 3, 2, None),
            make_update(7, 9, 1, "NEW"),
            make_update(7, 9, 1, "NEW"),
        ],
    ]
    table = ReportTable(spark, str(tmp_path / "reports"), fields=["category"])
    counts = ReportCounts(
        table, str(tmp_path / "counts"), {"category": col("category")}
    )
    table.start_from(builders.reports(spark, [{}] * 4, category="STORED"))
    counts.refresh()
    for batch_index in order:
        table.merge(builders.make_updates(spark, batches[batch_index]))
    counts.refresh()

    expected = [(2, "REVIVED", 5), (3, None, 6), (4, "STORED", None), (9, "NEW", 7)]
    assert sorted(collect_tuples(table.read())) == expected
    assert dict(counts.read().collect()) == {
        "REVIVED": 1,
        None: 1,
        "STORED": 1,
        "NEW": 1,
    }


def test_repeated_merge_and_refresh_write_no_rows(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path / "reports"), fields=["category"])
    counts = ReportCounts(
        table, str(tmp_path / "counts"), {"category": col("category")}
    )
    batch_df = builders.make_updates(
        spark, [{"report_id": 1, "category": "B"}], changed_at=datetime.min
    )
    table.start_from(builders.reports(spark, [{"category": "A"}]))
    table.merge(batch_df)
    table.merge(batch_df)
    assert table.changes_since(1).collect() == []
    counts.refresh()
    counts.refresh()
    assert len(list((tmp_path / "counts").glob("commit=*"))) == 1


def test_merge_requires_initial_load(spark, tmp_path):
    with pytest.raises(RuntimeError, match="start_from"):
        ReportTable(spark, str(tmp_path)).merge(builders.make_updates(spark, []))


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))
