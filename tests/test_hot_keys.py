"""Tests that results stay correct under key skew with broadcast joins disabled."""

import pytest
from slipbook.plans.arrears.debtors import link_units_by_shared_slips
from slipbook.schemas import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.made_up import make_edge_case_tables, make_slip, write_tables

HOT_VALUES = {
    "boleto": {"nossonumcnab": "00007"},
    "contas": {"idcond": 1, "numloja": "101"},
    "lojas": {"idcond": 1, "numloja": "101"},
    "boleto_alteracoes": {"nossonumcnab": "00008"},
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write edge case tables with `HOT_VALUES` in every third distinct row and its duplicates."""
    tables = make_edge_case_tables(seed=2)
    for table_name, hot_values in HOT_VALUES.items():
        skewed_rows = {
            row: tuple(
                hot_values.get(column, value)
                for column, value in zip(SCHEMAS[table_name].names, row)
            )
            for row in list(dict.fromkeys(tables[table_name]))[::3]
        }
        tables[table_name] = [skewed_rows.get(row, row) for row in tables[table_name]]
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


def test_groups_units_sharing_one_slip_without_pairwise_join(spark, tmp_path):
    num_units = 150_000
    data_dir = write_tables(
        tmp_path,
        boleto=[make_slip("A", 10, "2026-01", "2026-01-10", None, 7, None)],
        contas=[("A", idcond, "101") for idcond in range(num_units)],
    )
    groups_df = link_units_by_shared_slips(spark, data_dir).drop("idcond", "numloja")
    assert collect_sorted_rows(groups_df.groupBy(*groups_df.columns).count()) == [
        (0, "101", num_units, 7, num_units)
    ]
