"""Test properties of physical plans and intermediate results that only matter at scale."""

from contextlib import ExitStack
from uuid import uuid4

import pytest

from tests.support import assert_same_rows, run_sql
from tillstream import workspace
from tillstream.operators.dedup import MAX_BROADCAST_IDS, deduplicate_new_events
from tillstream.plans import cleaning, shop
from tillstream.plans.index import load_expected_sql, get_named_queries
from tillstream.session import session_defaults
from tillstream.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_validation_does_not_shuffle(spark, sample_data, plan_of):
    assert "Exchange" not in plan_of(cleaning.clean_events(spark, sample_data))


def test_top_products_applies_partial_limit_before_shuffle(spark, sample_data, plan_of):
    assert "5, Partial" in plan_of(shop.top_products_per_category(spark, sample_data))


@pytest.mark.parametrize("row_count", [MAX_BROADCAST_IDS, MAX_BROADCAST_IDS + 1, None])
def test_ids_are_broadcast_only_when_known_count_is_within_limit(
    spark, sample_data, plan_of, row_count
):
    batches_df, stored_df = (
        read_table(spark, sample_data, t) for t in ("sink_batches", "user_events")
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            deduplicate_new_events(
                batches_df, stored_df, ["batch_id", "row_no"], row_count
            )
        )
    assert ("Broadcast" in plan) == (row_count == MAX_BROADCAST_IDS)


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.fixture
def remote_shared_folder(spark, tmp_path, monkeypatch):
    """Configure a ViewFS shared folder that, like HDFS, is only accessible through Hadoop."""
    cluster = f"cluster-{uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{cluster}.link./shared", tmp_path.as_uri())
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "test.shared")
    with session_defaults(spark, {"test.shared": f"viewfs://{cluster}/shared"}):
        yield tmp_path


@pytest.mark.parametrize(
    "name",
    [
        "stream_product_totals",
    ],
)
def test_jobs_support_remote_shared_folder(
    spark, edge_data, remote_shared_folder, name
):
    result_df = get_named_queries()[name](spark, edge_data)
    assert_same_rows(result_df, run_sql(edge_data, load_expected_sql(name)))
    assert any(remote_shared_folder.iterdir())


def test_session_defaults_respect_existing_conf_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {set_key: "77", unset_key: "77"}):
        assert spark.conf.get(set_key) != "77" and spark.conf.get(unset_key) == "77"
    assert spark.conf.get(unset_key, None) is None


def test_shared_session_default_stays_set_until_last_job_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_job:
        first_job.enter_context(session_defaults(spark, {conf_key: "77"}))
        with session_defaults(spark, {conf_key: "77"}):
            first_job.close()
            assert spark.conf.get(conf_key) == "77"
    assert spark.conf.get(conf_key, None) is None


def test_discard_rejects_paths_outside_workspace(spark, tmp_path):
    job_workspace = workspace.create_workspace(spark, "own")
    for path in (
        str(tmp_path),
        f"{job_workspace.path}/..",
        f"{job_workspace.path}-neighbour",
    ):
        with pytest.raises(ValueError, match="is not in"):
            job_workspace.discard([path])
