"""Session settings name real Spark options, and the shared folder is stable."""

import pytest

from cadence.session import CLUSTER_CONF, RECOMMENDED_CONF, SHUFFLE_CLEANUP, run_dir, shared_dir, stored

# State-store options are read by prefix and so are not listed by SET -v.
STATE_STORE_KEYS = {
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
}


@pytest.fixture(scope="module")
def known(spark):
    return {r[0] for r in spark.sql("SET -v").collect()}


@pytest.mark.parametrize("key", sorted(set(RECOMMENDED_CONF) | set(CLUSTER_CONF)))
def test_setting_is_known_to_spark(known, key):
    assert key in known or key in STATE_STORE_KEYS


def test_shared_folder_is_stable_and_runs_are_fresh(spark):
    assert shared_dir(spark) == shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_a_stored_table_outlives_its_shuffle_and_leaves_settings_alone(spark, known):
    assert SHUFFLE_CLEANUP in known
    before = spark.conf.get(SHUFFLE_CLEANUP)
    frame = spark.range(1000).repartition(4, "id").groupBy("id").count()
    table = stored(frame, "counts")
    assert table.count() == frame.count() == table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
