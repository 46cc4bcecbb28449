"""Session sizing for large landing archives."""

from lanecast.session import ROCKSDB_STATE_STORE, sizing_conf


def test_sizing_scales_shuffles_with_input_within_bounds():
    small, mid, huge = sizing_conf(1 << 30), sizing_conf(1000 << 30), sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert mid["spark.sql.shuffle.partitions"] == "1000"
    assert huge["spark.sql.shuffle.partitions"] == "50000"
    assert huge["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "50000"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_sizing_keeps_stream_state_in_rocksdb():
    assert sizing_conf(1 << 40)["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_STATE_STORE
