from __future__ import annotations

from types import SimpleNamespace

import pytest

from loanbook.session import ScopedSetting, run_concurrently
from loanbook.storage.scratch import scratch_folder


def test_scoped_setting_is_restored_when_last_context_exits(spark):
    conf_key = "spark.sql.shuffle.partitions"
    setting = ScopedSetting(conf_key)
    original_value = spark.conf.get(conf_key)
    with setting.applied_to(spark, 3):
        with pytest.raises(KeyError), setting.applied_to(spark, 3):
            raise KeyError
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == original_value


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: row_counts.append(spark.range(12 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(row_counts) == [4, 6]


def test_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="folder that all executors share"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
