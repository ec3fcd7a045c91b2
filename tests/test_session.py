"""Tests for shared working storage and concurrent step execution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmill.session import (
    materialize,
    run_together,
    new_shared_folder_path,
    working_storage,
)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_shared_folder_path(session, "step").startswith(
        "hdfs:///shared/reelmill/step-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder_path(fake_cluster_session({}), "step")


def test_working_storage_cleans_up_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with working_storage(spark):
        (inner_df,) = run_together(spark, lambda: materialize(outer_df))
        inner_dir = get_input_dir(inner_df)
        assert inner_df.count() == 3
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_concurrent_steps_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
