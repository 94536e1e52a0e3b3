"""Tests for the corpus operators' command-line interface."""

from pathlib import Path

import pytest

from tapweave.llm.__main__ import main
from tapweave.workspace import shared_folder
from tests.comparison import sample_dir


@pytest.mark.parametrize(
    "command", ["identify-languages", "count-tokens", "schedule-mix", "pack"]
)
def test_command_writes_output_and_cleans_up_scratch_files(spark, tmp_path, command):
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("*.parquet"))
    input_path = f"{sample_dir('sf0.001')}/documents.parquet"
    main([command, "--input", input_path, "--output", str(tmp_path / "out")])
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
    assert set(scratch_dir.rglob("*.parquet")) == files_before
