"""Work folders come from the session's checkpoint setting, with a local fallback when it is unset."""

from __future__ import annotations

import os

from shopsignal import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting must not be changed at run time")


class _Context:
    master = "local[2]"
    def __init__(self):
        self.applicationId = "app-test-fallback"
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_root_comes_from_the_setting(tmp_path):
    fake = _Session({"spark.checkpoint.dir": str(tmp_path)})
    assert session.checkpoint_root(fake) == str(tmp_path)
    work = session.new_work_dir(fake, "probe")
    assert work.startswith(str(tmp_path)) and os.path.isdir(work)
    assert session.new_work_dir(fake, "probe") != work


def test_unset_setting_gets_one_local_folder_per_application():
    fake = _Session({})
    first = session.checkpoint_root(fake)
    assert os.path.isdir(first) and fake.sparkContext.dir == first
    assert session.checkpoint_root(fake) == first


def test_sizing_scales_with_input():
    small = session.sizing_conf(50 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(small["spark.sql.files.maxPartitionBytes"]) >= 1 << 20
    huge = session.sizing_conf(100 * 1024**4, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 200_000 or int(huge["spark.sql.shuffle.partitions"]) >= 16000
    assert int(huge["spark.sql.files.maxPartitionBytes"]) == session.TARGET_PARTITION_BYTES
