import pytest

from tests.compare import rows_of
from tests.faults import inject_commit_failure
from touchline.operators.incremental import diff_tables
from touchline.sinks import table as table_module
from touchline.sinks.grid import Grid
from touchline.sinks.table import StoredTable

SCHEMA = "name string, value long"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, key=["name"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_writing_diff_applies_inserts_updates_and_deletes(table, frame):
    assert rows_of(table.read()) == []
    table.write(frame(("same", 1), ("changed", 1), ("gone", 1), (None, None)))
    new_df = frame(("same", 1), ("changed", None), ("added", 1), (None, 2))
    changes = diff_tables(table.read(), new_df, table.key)
    assert rows_of(changes) == [
        (None, None, 2, "update"),
        ("added", None, 1, "insert"),
        ("changed", 1, None, "update"),
        ("gone", 1, None, "delete"),
    ]
    table.write(changes)
    assert rows_of(table.read()) == rows_of(new_df)


def test_versioned_writes_are_idempotent_and_support_time_travel(table, frame):
    for version, value in [(0, 1), (1, 2), (1, 3)]:
        table.write(frame(("a", value)), version)
    assert rows_of(table.read()) == [("a", 2)]
    assert rows_of(table.read(before=1)) == [("a", 1)]
    with pytest.raises(ValueError, match="lacks the versions"):
        table.write(frame(("a", 4)), 3)


def test_next_version_follows_latest_commit_marker(table, tmp_path):
    (tmp_path / "commits").mkdir()
    for version in range(20):
        assert table.next_version() == version
        (tmp_path / f"commits/{version:010d}").touch()


def test_uncommitted_write_is_not_visible(table, frame):
    table.write(frame(("a", 1)))
    with inject_commit_failure(), pytest.raises(InterruptedError):
        table.write(frame(("a", 2)), notes=frame(("lost", 0)))
    assert rows_of(table.read()) == [("a", 1)]
    assert rows_of(table.read_attachment("notes", SCHEMA)) == []


def test_commits_are_compacted_into_one_folder(table, frame, monkeypatch):
    monkeypatch.setattr(table_module, "COMMITS_PER_PARTITION", 3)
    for version in range(4):
        new_df = frame(("kept", 0), (f"only in {version}", version))
        table.write(
            diff_tables(table.read(), new_df, table.key), notes=frame(("note", version))
        )
    assert (len(table.live_folders()), len(table.obsolete_folders())) == (1, 3)
    assert rows_of(table.read()) == [("kept", 0), ("only in 3", 3)]
    assert table.read_attachment("notes", SCHEMA).count() == 4


@pytest.mark.parametrize("key, copies", [((), 3), (("name", "value"), 1)])
def test_compacts_only_partitions_over_commit_limit(
    spark, tmp_path, frame, monkeypatch, key, copies
):
    monkeypatch.setattr(table_module, "COMMITS_PER_PARTITION", 2)
    table = StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key,
        Grid(1, period_seconds=10, time="value", column="name"),
    )
    table.write(frame(("quiet", -5), ("busy", 15)))
    unchanged_folder = table.live_folders()[0]
    for _ in range(2):
        table.write(frame(("busy", 15)))
    assert len(table.live_folders()) == 2 and unchanged_folder in table.live_folders()
    assert rows_of(table.read()) == [("busy", 15)] * copies + [("quiet", -5)]


def test_read_prunes_partitions_and_rejects_mismatched_grid(spark, tmp_path, frame):
    grid = Grid(4, period_seconds=10, time="value", column="name")
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by=grid)
    table.write(frame(*(("a", time) for time in (-1, 9, 10, 29, 30))))

    def read_timestamps(cells):
        return [time for _, time in rows_of(table.read(cells=cells))]

    assert read_timestamps(grid.near(frame(("a", 10)))) == [10]
    assert read_timestamps(grid.near(frame(("a", 0)), 1)) == [-1, 9]
    assert read_timestamps(grid.onward(frame(("a", 20)), 1)) == [10, 29, 30]
    with pytest.raises(ValueError, match="not written with"):
        StoredTable(
            spark, str(tmp_path), SCHEMA, partition_by=Grid(5, 10, "value", "name")
        ).read()
