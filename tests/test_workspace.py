from types import SimpleNamespace

import pytest

from smeltery import filesystem
from smeltery.workspace import run_concurrently, scratch_folder


def _make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_is_under_shared_checkpoint_dir():
    session = _make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "a").startswith("hdfs:///shared/a-")
    assert scratch_folder(session, "a") != scratch_folder(session, "a")


def test_scratch_folder_falls_back_to_warehouse_only_if_shared_by_executors(
    monkeypatch,
):
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: path)
    monkeypatch.setattr(
        filesystem, "create_transient_folder", lambda _, parent: f"{parent}/own"
    )
    for master, warehouse_dir in (
        ("local[2]", "file:/tables"),
        ("yarn", "hdfs:///tables"),
    ):
        session = _make_fake_session(
            master, **{"spark.sql.warehouse.dir": warehouse_dir}
        )
        assert scratch_folder(session, "a").startswith(f"{warehouse_dir}/own/a-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(
            _make_fake_session("yarn", **{"spark.sql.warehouse.dir": "file:/tables"}),
            "a",
        )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, lambda i: (i, context.getLocalProperty("owner")), range(20)
    )
    context.setLocalProperty("owner", None)
    assert results == [(i, "nightly") for i in range(20)]
