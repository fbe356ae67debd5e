"""Tests for reading and merging control workbooks, using synthetic valid and corrupt files."""

from datetime import datetime

from slipbook.plans.names.control_list import merge_control_lists
from slipbook.sinks.tables import VersionedTable
from tests.compare import collect_sorted_rows
from tests.made_up import write_tables
from tests.spreadsheets import make_control_workbook

JANUARY = datetime(2026, 1, 1)
FEBRUARY = datetime(2026, 2, 1)
HEADER_CELLS_XML = '<c t="str"><v>Condominio</v></c><c t="str"><v>Ativo</v></c>'


def test_latest_workbook_takes_precedence(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        controle=[
            ("Kept", None),
            ("Kept", True),
            ("Off", True),
            ("Tie", False),
            ("  ", True),
        ],
        planilhas=[
            (
                "z",
                JANUARY,
                make_control_workbook([("Off", True), ("New", False), ("New", True)]),
            ),
            (
                "a",
                FEBRUARY,
                make_control_workbook([("Off", "Sim"), ("Tie", True), (" ", True)]),
            ),
            ("b", FEBRUARY, make_control_workbook([("Tie", False)])),
            *((f"broken{n:02}", FEBRUARY, b"?") for n in range(25)),
        ],
    )
    assert collect_sorted_rows(
        merge_control_lists(spark, data_dir, table_dir=f"{tmp_path}/list")
    ) == [
        ("Kept", True, "controle", "mantido"),
        ("New", True, "z", "novo"),
        ("Off", False, "a", "alterado"),
        ("Tie", False, "b", "mantido"),
    ]
    rejected_df = VersionedTable(spark, f"{tmp_path}/list/inutilizaveis").read()
    assert collect_sorted_rows(rejected_df) == [
        (f"broken{n:02}", "ilegivel") for n in range(25)
    ]
