"""Scratch data is written to shared storage, and explicit session settings take precedence over defaults."""

import pytest

from asknown import session
from asknown.session import run_concurrently, new_scratch_path, session_defaults
from asknown.sources.files import ForeignFolderError, claim_folder
from asknown.sources.tables import materialize

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(session, "_shared_folder", lambda _: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "anything")


def test_session_default_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {CONFIG_KEY: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_session_default_does_not_override_explicit_setting(spark):
    with session_defaults(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_claim_folder_rejects_conflicting_purpose(spark, tmp_path):
    for _ in range(2):
        claim_folder(spark, str(tmp_path), "a warehouse")
    with pytest.raises(ForeignFolderError):
        claim_folder(spark, str(tmp_path), "ingested lines")
