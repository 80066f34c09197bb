from pathlib import Path
from unittest import mock

import pytest

from tests.compare import rows_of
from tests.faults import simulate_shuffle_loss
from touchline import filesystem
from touchline.catalog import QUERIES
from touchline.session import materialize, shared_folder, run_concurrently


def make_session(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_read_from_session_config():
    assert (
        shared_folder(make_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session(master))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("name", ["conversion_funnel", "activity_log_attribution"])
def test_query_cleans_up_intermediate_files(spark, tiny_tables, name):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_entries = set(shared_dir.iterdir())
    result_files = QUERIES[name](spark, tiny_tables).inputFiles()
    assert {entry.name for entry in set(shared_dir.iterdir()) - existing_entries} == {
        Path(file).parent.name for file in result_files
    }


def test_working_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with filesystem.working_folder(spark, str(tmp_path), "work") as work_dir:
        Path(work_dir, "file").touch()
    assert [entry.name for entry in tmp_path.iterdir()] == ["neighbour"]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])


@pytest.mark.usefixtures("busy_keys_split")
@pytest.mark.parametrize(
    "name", ["effective_attribution", "conversion_funnel", "potential_attribution"]
)
def test_result_can_be_recomputed_after_executor_loss(spark, hostile_tables, name):
    result_df = QUERIES[name](spark, hostile_tables)
    expected = rows_of(result_df)
    simulate_shuffle_loss(spark)
    assert rows_of(result_df) == expected
