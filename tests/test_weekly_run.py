"""Test the weekly Monday run, its failure recovery and its CLI entry point."""

import subprocess
import sys
from pathlib import Path

import pytest
from slipbook.catalog import get_all_jobs
from slipbook.sinks.tables import VersionedTable
from tests.spreadsheets import read_sheets

CONSOLIDATED_FILENAME = "consolidado_geral_20260302_060000.xlsx"


def read_output_workbooks(output_dir) -> dict[str, dict]:
    return {path.name: read_sheets(path) for path in output_dir.iterdir()}


def read_run_record(spark, journal_dir):
    return VersionedTable(spark, f"{journal_dir}/20260302_060000/registro").read()


def raise_injected_error(*_):
    raise OSError("failure made up for the test")


def test_all_jobs_are_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_jobs() if f"`{name}`" not in job_docs] == []
