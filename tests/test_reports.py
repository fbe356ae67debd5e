"""Test the five reports against manually calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from slipbook.plans.entries import match_condominiums_to_entries
from slipbook.plans.reports import per_entry, portfolio
from slipbook.plans.steps import aggregates, orderings
from slipbook.sources.tables import MissingColumnError, conform_to_schema
from tests.compare import collect_sorted_rows
from tests.made_up import (
    make_single_unit_tables,
    make_slip,
    write_tables,
    write_tables_with_source_types,
)

OVERPAID = "Pagou a mais (juros/multa)"
UNDERPAID = "Pagou a menos (desconto/parcial)"


def test_slip_detail(spark, worked_dir):
    detail = per_entry.report_slip_detail(spark, worked_dir).select(
        "entrada",
        "posicao",
        "nossonumcnab",
        "datavencimento",
        "difvalor",
        "tipodif",
        "status",
    )
    assert collect_sorted_rows(detail) == [
        ("Solar", 1, "B12", "15/11/2025", None, "Saldo em Aberto", "Em Aberto"),
        ("Solar", 2, "B01", "10/12/2025", 0, "Pago exato", "Baixado"),
        ("Solar", 3, "B02", "05/01/2026", Decimal("10.50"), OVERPAID, "Baixado"),
        ("Solar", 4, "B03", "10/02/2026", None, "Saldo em Aberto", "Em Aberto"),
        ("Solar", 5, "B04", "20/02/2026", None, "Saldo em Aberto", "Em Aberto"),
        ("Solar", 6, "B05", "10/01/2026", -10, UNDERPAID, "Baixado"),
        ("Solar", 7, "B07", "10/03/2026", 0, OVERPAID, "Baixado"),
        ("Solar Norte", 1, "B12", "15/11/2025", None, "Saldo em Aberto", "Em Aberto"),
    ]


def test_unit_summary(spark, worked_dir):
    assert collect_sorted_rows(per_entry.report_unit_summary(spark, worked_dir)) == [
        ("Solar", "101", 5, 3, 2, 1, 1, Decimal("10.50"), 1650, "Inadimplente", 1),
        ("Solar", "102", 2, 0, 2, 0, 1, 0, 0, "Adimplente", 2),
        ("Solar Norte", "101", 1, 1, 0, 0, 0, 0, 400, "Inadimplente", 1),
    ]


def test_condominium_summary(spark, worked_dir):
    assert collect_sorted_rows(
        portfolio.report_condominium_summary(spark, worked_dir)
    ) == [
        ("Solar", 3, 1, 5, 3, Decimal("600.504"), 2450, Decimal("10.504"), 33.33, 1),
        ("Solar Norte", 1, 1, 0, 1, 0, 400, 0, 100.0, 2),
    ]


def test_delinquent_units(spark, worked_dir):
    assert collect_sorted_rows(
        portfolio.report_delinquent_units(spark, worked_dir)
    ) == [
        ("Solar", "101", 3, 2450, "2026-02", 1),
        ("Solar Norte", "101", 1, 400, "2025-11", 1),
    ]


def test_portfolio_kpis(spark, worked_dir):
    assert collect_sorted_rows(portfolio.report_portfolio_kpis(spark, worked_dir)) == [
        (1, "Total de Condomínios", "2"),
        (2, "Total de Unidades", "4"),
        (3, "Unidades Inadimplentes", "2"),
        (4, "Taxa de Inadimplência", "50.00%"),
        (5, "Valor Total em Aberto", "R$ 2,850.00"),
        (6, "Valor Total Pago", "R$ 600.50"),
        (7, "Total Juros Recebidos", "R$ 10.50"),
    ]


def test_portfolio_kpis_with_empty_input(spark, empty_dir):
    values = [
        row[2]
        for row in collect_sorted_rows(
            portfolio.report_portfolio_kpis(spark, empty_dir)
        )
    ]
    assert values == ["0", "0", "0", None, "R$ 0.00", "R$ 0.00", "R$ 0.00"]


def test_slips_differing_only_in_status_are_not_deduplicated(spark, tmp_path):
    slips = [
        make_slip("A", status, "2026-01", "2026-01-10", "2026-01-10", 5, 5)
        for status in (10, 40)
    ]
    data_dir = write_tables(tmp_path, **make_single_unit_tables(slips))
    first, second = collect_sorted_rows(per_entry.report_slip_detail(spark, data_dir))
    assert first == second


def test_oldest_month_is_compared_lexicographically(spark, tmp_path):
    months = ("12/2025", "01/2026")
    slips = [
        make_slip(month, 10, month, "2026-01-10", None, 5, None) for month in months
    ]
    debtors = portfolio.report_delinquent_units(
        spark, write_tables(tmp_path, **make_single_unit_tables(slips))
    )
    assert debtors.first().mes_mais_antigo == "01/2026"


def test_duplicate_rows_multiply_totals_without_join_explosion(spark, tmp_path):
    tables = make_single_unit_tables(
        [make_slip("A", 10, "2026-01", "2026-01-10", None, 2, None)]
    )
    data_dir = write_tables(
        tmp_path, **{name: rows * 10_000 for name, rows in tables.items()}
    )
    summary = portfolio.report_condominium_summary(spark, data_dir).first()
    assert (summary.boletos_em_aberto, summary.valor_total_em_aberto) == (
        10**16,
        2 * 10**16,
    )
    assert per_entry.report_slip_detail(spark, data_dir).count() == 1


@pytest.mark.parametrize(
    ("match", "ignore_case", "matching"),
    [
        ("exact", False, {"D'Ouro"}),
        ("exact", True, {"D'Ouro", "solar", "SOLAR "}),
        ("contains", False, {"D'Ouro", "ola"}),
        ("contains", True, {"D'Ouro", "ola", "solar"}),
    ],
)
def test_names_match_literally(spark, match, ignore_case, matching):
    condominiums = spark.createDataFrame(
        [(1, "Solar"), (2, "D'Ouro")], "idcond long, resumo string"
    )
    names = ["solar", "SOLAR ", "Sol_r", "S%", "ola", "D'Ouro"]
    entries = spark.createDataFrame([(name,) for name in names], "entrada string")
    matches = match_condominiums_to_entries(condominiums, entries, match, ignore_case)
    assert {row.entrada for row in matches.collect()} == matching


def test_delinquent_units_reconcile_with_condominium_summary(spark, awkward_dir):
    summary = portfolio.report_condominium_summary(spark, awkward_dir)
    expected = summary.where("unidades_inadimplentes > 0").select(
        "condominio", "unidades_inadimplentes", "valor_total_em_aberto"
    )
    debtors = portfolio.report_delinquent_units(spark, awkward_dir).groupBy(
        "condominio"
    )
    assert collect_sorted_rows(
        debtors.agg(F.count("*"), F.sum("valor_em_aberto"))
    ) == collect_sorted_rows(expected)


def test_grand_totals_unpivot_to_seven_labeled_rows(spark, worked_dir):
    assert [
        row[1]
        for row in collect_sorted_rows(
            aggregates.grand_totals_as_rows(spark, worked_dir)
        )
    ] == [
        "Total de Condomínios",
        "Total de Unidades",
        "Unidades Inadimplentes",
        "Taxa de Inadimplência",
        "Valor Total em Aberto",
        "Valor Total Pago",
        "Total Juros Recebidos",
    ]


def test_condominiums_and_their_debtors_sort_by_descending_debt(spark, tmp_path):
    debts = {(1, "1"): 10, (2, "1"): 20, (2, "2"): 300, (2, "3"): 50, (3, "1"): 100}
    names = list(enumerate("ABC", start=1))
    data_dir = write_tables(
        tmp_path,
        boleto=[
            make_slip(str(debt), 10, "2026-01", None, None, debt, None)
            for debt in debts.values()
        ],
        contas=[(str(debt), *unit) for unit, debt in debts.items()],
        condominios=names,
        lojas=list(debts),
        controle=[(name, True) for _, name in names],
    )
    condominiums = orderings.sorted_condominiums(spark, data_dir).collect()
    assert [row.condominio for row in condominiums] == ["B", "C", "A"]
    debtors = orderings.sorted_debtors(spark, data_dir).collect()
    assert [row.condominio + row.unidade for row in debtors] == [
        "A1",
        "B2",
        "B3",
        "B1",
        "C1",
    ]


def test_grouping_and_sorting_respect_timestamps_and_numeric_keys(spark, tmp_path):
    data_dir = write_tables_with_source_types(tmp_path)
    detail = per_entry.report_slip_detail(spark, data_dir)
    assert collect_sorted_rows(
        detail.select("posicao", "unidade", "nossonumcnab", "datavencimento")
    ) == [
        (1, 2, 30, "10/02/2026"),
        (2, 2, 30, "10/02/2026"),
        (3, 10, 4, "10/02/2026"),
        (4, 101, 200, "10/02/2026"),
    ]


def test_conform_to_schema_ignores_case_and_raises_on_missing_column(spark):
    df = spark.createDataFrame([("x", 101, 7)], "Extra string, NumLoja int, IDCond int")
    assert collect_sorted_rows(conform_to_schema(df, "lojas")) == [(7, 101)]
    with pytest.raises(MissingColumnError, match="nossonumcnab"):
        conform_to_schema(df, "contas")
