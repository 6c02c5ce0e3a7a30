"""Test that exiting a scratch scope deletes its intermediate results and leaves other files intact."""

from pathlib import Path

import pytest

from keyloom.workspace import new_folder_path, scratch_scope, materialize_to_parquet


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def write_scratch_file(spark):
    return to_local_path(
        materialize_to_parquet(spark.range(1, numPartitions=1)).inputFiles()[0]
    )


def test_scratch_scope_deletes_only_its_own_scratch_files(spark):
    preexisting_file = write_scratch_file(spark)
    with scratch_scope():
        outer_file = write_scratch_file(spark)
        report_dir = to_local_path(new_folder_path(spark, "report"))
        report_dir.mkdir()
        with scratch_scope():
            inner_file = write_scratch_file(spark)
        assert outer_file.exists() and not inner_file.parent.exists()
        second_outer_file = write_scratch_file(spark)
    assert not outer_file.parent.exists() and not second_outer_file.parent.exists()
    assert (
        preexisting_file.exists()
        and report_dir.exists()
        and write_scratch_file(spark).exists()
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError), scratch_scope():
        scratch_file = write_scratch_file(spark)
        raise RuntimeError
    assert not scratch_file.parent.exists()
