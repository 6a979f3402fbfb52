"""Tests for repeatedly written tables: overwrites, interrupted writes, pruning, compaction and expiration."""

from datetime import date
from pathlib import Path

import pytest

from demandloom.sources.commits import CommitLog
from demandloom.sources.files import OwnedDirectories
from tests.support import rows, stopped_before_commit

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 1, day) for day in (2, 3, 4))


def create_key_value_df(spark, *records):
    return spark.createDataFrame(list(records), "key string, value int")


def runs(spark, *records):
    return spark.createDataFrame(
        list(records), "pred_date date, pred_hour int, value string"
    )


def get_input_dirs(df):
    return {Path(file_path).parent for file_path in df.inputFiles()}


def test_commit_increments_version_and_retries_on_conflict(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(10):
        assert (log.version(), log.read().get("count", 0)) == (version, version)
        log.commit(lambda state: {"count": state.get("count", 0) + 1})

    def increment_with_conflict(state):
        if state["count"] == 10:
            log.commit(lambda _: {"count": 100})
        return {"count": state["count"] + 1}

    assert log.commit(increment_with_conflict) == log.read() == {
        "count": 101
    } and log.read(3) == {"count": 3}


def test_discard_removes_only_owned_directories(spark, tmp_path):
    owned_dirs = OwnedDirectories(spark)
    unowned_dir = OwnedDirectories(spark).create(str(tmp_path), "")
    assert (
        owned_dirs.discard(owned_dirs.create(str(tmp_path), ""))
        and not owned_dirs.discard(unowned_dir)
        and not owned_dirs.discard(str(tmp_path))
    )
    assert owned_dirs.written_into(str(tmp_path)) == [] and list(
        tmp_path.iterdir()
    ) == [Path(unowned_dir)]
