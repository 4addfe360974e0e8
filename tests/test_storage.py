"""Tests for the storage location of materialized intermediate results."""

from unittest.mock import Mock

import pytest

from quayside.errors import LoadError
from quayside.storage import materialize, get_shared_folder


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def session_without_checkpoint_folder(spark, master, warehouse_dir):
    session = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    session.conf.get.side_effect = {"spark.sql.warehouse.dir": str(warehouse_dir)}.get
    session.sparkContext = Mock(
        master=master, applicationId="app-1", **{"getCheckpointDir.return_value": None}
    )
    return session


def test_falls_back_to_warehouse_dir_without_checkpoint_dir(spark, tmp_path):
    session = session_without_checkpoint_folder(spark, "local[2]", tmp_path)
    assert get_shared_folder(session) == f"file:{tmp_path}/quayside-app-1"


def test_cluster_without_shared_storage_raises(spark, tmp_path):
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoint_folder(spark, "yarn", tmp_path))
