"""Tests for change log jobs, covering reruns and results that have no SQL reference."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from slipbook.catalog import render_sql
from slipbook.defaults import RUN_TIME
from slipbook.plans.changes.extracts import diff_extracts, derive_slip_changes
from slipbook.plans.changes.merge import SlipTable, apply_changes
from slipbook.plans.changes.replacements import trace_replaced_slips
from slipbook.plans.changes.versions import (
    reproduce_unit_summary,
    slip_version_history,
    get_slips_as_of,
)
from slipbook.plans.changes.weekly_summary import refresh_weekly_summary
from slipbook.schemas import SLIP_COLUMNS
from slipbook.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.made_up import make_change, make_single_unit_tables, make_slip, write_tables


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    changes_df = read_table(spark, awkward_dir, "boleto_alteracoes")
    table = SlipTable(spark, str(tmp_path))
    table.load(read_table(spark, awkward_dir, "boleto"))
    later_df = changes_df.where("seq >= 300")
    earlier_df = changes_df.where("seq < 300")
    for batch_df in (later_df, earlier_df, earlier_df):
        table.merge(batch_df)
    assert_matches_sql(table.read(), render_sql("merge_slip_changes"), awkward_dir)


def test_weekly_refresh_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    for last_week, weeks in [(1, 2), (2, 1), (10, 8), (4, 1)]:
        run_time = RUN_TIME + timedelta(weeks=last_week)
        history_df = refresh_weekly_summary(
            spark, awkward_dir, run_time=run_time, weeks=weeks, table_dir=str(tmp_path)
        )
    assert_matches_sql(history_df, render_sql("refresh_weekly_summary"), awkward_dir)


def test_rerunning_week_with_empty_input_deletes_stale_rows(
    spark, worked_dir, empty_dir, tmp_path
):
    refresh_weekly_summary(spark, worked_dir, weeks=2, table_dir=str(tmp_path))
    history_df = refresh_weekly_summary(
        spark, empty_dir, weeks=1, table_dir=str(tmp_path)
    )
    assert {row.semana for row in history_df.collect()} == {date(2026, 5, 4)}


def test_rerun_within_same_week_overwrites_monday_snapshot(spark, worked_dir, tmp_path):
    for timestamp in ("2026-03-09T06:00", "2026-03-10T15:30", "2026-03-16T05:59"):
        options = {
            "run_time": datetime.fromisoformat(timestamp),
            "table_dir": str(tmp_path),
        }
        history_df = refresh_weekly_summary(spark, worked_dir, weeks=1, **options)
    monday = date(2026, 3, 9)
    expected = [(monday, "Solar"), (monday, "Solar Norte")]
    assert collect_sorted_rows(history_df.select("semana", "condominio")) == expected


def test_sequence_number_takes_precedence_over_event_time(spark, tmp_path):
    issued = make_slip("A", 10, "2026-03", "2026-03-10", None, 100, None)
    paid = make_slip("A", 40, "2026-03", "2026-03-10", "2026-03-05", 100, 100)
    change_log = [
        make_change(1, "U", "2026-04-20", issued),
        make_change(2, "U", "2026-03-05", paid),
    ]
    data_dir = write_tables(
        tmp_path, **make_single_unit_tables([issued]), boleto_alteracoes=change_log
    )
    slip_version_history(spark, data_dir, table_dir=f"{tmp_path}/history")
    for history_dir in (None, f"{tmp_path}/history"):
        summary_df = reproduce_unit_summary(spark, data_dir, history_dir=history_dir)
        assert collect_sorted_rows(
            summary_df.select("total_boletos", "status_unidade")
        ) == [(1, "Adimplente")]


def test_as_of_query_returns_point_in_time_snapshot(spark, tmp_path):
    issued = make_slip("A", 10, "2026-03", "2026-03-10", None, 100, None)
    paid = make_slip("A", 40, "2026-03", "2026-03-10", "2026-03-05", 100, 100)
    change_log = [
        make_change(1, "U", "2026-03-05", paid),
        make_change(2, "D", "2026-03-09", ("A", *[None] * 6)),
    ]
    versions_df = slip_version_history(
        spark, write_tables(tmp_path, boleto=[issued], boleto_alteracoes=change_log)
    )
    snapshots = [
        collect_sorted_rows(get_slips_as_of(versions_df, datetime(2026, 3, day)))
        for day in (4, 5, 9)
    ]
    assert snapshots == [[issued], [paid], []]


def test_replacement_chains_resolve_to_current_slip(spark, tmp_path):
    slips = [
        make_slip("fee1", 20, "2025-10", "2025-10-10", None, 1000, None),
        make_slip("levy", 10, "2025-10", "2025-10-20", None, 300, None),
        make_slip("fee2", 30, "10/2025", "2025-12-10", None, 1150, None),
        make_slip("fee3", 10, "2025-10", "2026-02-10", None, 1300, None),
        make_slip("gone", 20, "2025-11", "2025-11-10", None, 1000, None),
        make_slip("kept", 20, "2025-12", "2025-12-10", "2025-12-09", 1000, 1000),
        make_slip("new", 10, "2026-01", "2026-01-10", None, 1000, None),
        make_slip("blank", 30, None, None, None, None, None),
    ]
    reissued = make_slip("again", 40, "2026-01", "2026-03-04", "2026-03-11", 1000, 1000)
    change_log = [
        make_change(
            1,
            "U",
            "2026-03-03",
            make_slip("new", 20, "2026-01", "2026-03-04", None, 1000, None),
        ),
        make_change(2, "I", "2026-03-12", reissued),
    ]
    data_dir = write_tables(
        tmp_path,
        **make_single_unit_tables(slips * 2, ["again"]),
        boleto_alteracoes=change_log,
    )
    chains_df = trace_replaced_slips(spark, data_dir).select(
        "boleto_original",
        "boleto_atual",
        "substituicoes",
        "desfecho",
        "idade_original",
        "idade_aparente",
    )
    assert collect_sorted_rows(chains_df) == [
        ("blank", "blank", 0, "sem_substituto", None, None),
        ("fee1", "fee3", 2, "em_aberto", 153, 30),
        ("gone", "gone", 0, "sem_substituto", 122, 122),
        ("new", "again", 1, "pago", 60, 7),
    ]


def test_replacement_must_be_reportable_and_issued_later(spark, tmp_path):
    slips = [
        make_slip("a", 20, "2025-10", "2025-10-10", None, 1000, None),
        make_slip("a's twin", 10, "2025-10", "2025-10-10", None, 1000, None),
        make_slip("b", 20, "2025-11", "2025-11-10", None, 1000, None),
        make_slip("excluded", 30, "2025-11", "2025-12-10", "2025-12-09", 1000, 1000),
        make_slip("c", 20, "2025-12", "2025-12-10", None, 1000, None),
    ]
    inserted = make_slip("logged", 10, "2025-12", "2025-12-05", None, 1000, None)
    change_log = [make_change(1, "I", "2026-03-03", inserted)]
    data_dir = write_tables(
        tmp_path,
        **make_single_unit_tables(slips, ["logged"]),
        boleto_alteracoes=change_log,
    )
    chains_df = trace_replaced_slips(spark, data_dir).select(
        "boleto_original", "boleto_atual"
    )
    assert collect_sorted_rows(chains_df) == [("a", "a"), ("b", "b"), ("c", "logged")]


def test_every_withdrawn_slip_is_in_exactly_one_chain(spark, awkward_dir):
    chains_by_unit = trace_replaced_slips(spark, awkward_dir).groupBy(
        "idcond", "numloja"
    )
    expected_sql = f"""
        SELECT idcond, numloja, count(DISTINCT slip) AS slips
        FROM ({render_sql("merge_slip_changes")}) slip
        NATURAL JOIN contas NATURAL JOIN condominios NATURAL JOIN lojas
        WHERE situacao IN (20, 30) AND datapagamento IS NULL
        GROUP BY idcond, numloja
    """
    counts_df = chains_by_unit.agg(F.sum("retirados").alias("slips"))
    assert_matches_sql(counts_df, expected_sql, awkward_dir)


def test_reproduces_past_report_from_stored_history(spark, awkward_dir, tmp_path):
    slip_version_history(spark, awkward_dir, table_dir=str(tmp_path))
    summary_df = reproduce_unit_summary(spark, awkward_dir, history_dir=str(tmp_path))
    assert_matches_sql(summary_df, render_sql("reproduce_unit_summary"), awkward_dir)


def test_applying_derived_changes_reproduces_later_extract(spark, awkward_dir):
    earlier_df = read_table(spark, awkward_dir, "boleto")
    later_df = apply_changes(
        earlier_df, read_table(spark, awkward_dir, "boleto_alteracoes")
    )
    changes_df = diff_extracts(earlier_df, later_df, RUN_TIME)
    assert collect_sorted_rows(
        apply_changes(earlier_df, changes_df).distinct()
    ) == collect_sorted_rows(later_df.distinct())


def test_derived_changes_exclude_unchanged_slips(spark, tmp_path):
    def make_open_slip(slip_number, amount=100):
        return make_slip(slip_number, 10, "2026-03", None, None, amount, None)

    earlier_rows = [
        make_open_slip("same"),
        make_open_slip("gone"),
        make_open_slip("raised"),
        make_open_slip("split"),
        make_open_slip(None),
    ]
    later_rows = [make_open_slip("same")] * 2 + [
        make_open_slip("new"),
        make_open_slip("raised", 120),
        make_open_slip(None, 1),
    ]
    later_rows += [make_open_slip("split"), make_open_slip("split", 50)]
    changes_df = derive_slip_changes(
        spark,
        write_tables(tmp_path / "later", boleto=later_rows),
        earlier_dir=write_tables(tmp_path / "earlier", boleto=earlier_rows),
        last_seq=10,
    )
    assert collect_sorted_rows(
        changes_df.select("seq", "operacao", "nossonumcnab", "valor", "em_conflito")
    ) == [
        (11, "I", None, 1, True),
        (12, "D", None, 100, True),
        (13, "D", "gone", None, False),
        (14, "I", "new", 100, False),
        (15, "U", "raised", 120, False),
        (16, "U", "split", 50, True),
        (17, "U", "split", 100, True),
    ]


def test_derived_changes_account_for_every_differing_row(spark, small_dir):
    earlier_rows, later_rows = (
        set(fetch_sql_rows(f"FROM {t}", small_dir))
        for t in ("boleto", "boleto_posterior")
    )
    changes = collect_sorted_rows(
        derive_slip_changes(spark, small_dir).select("operacao", *SLIP_COLUMNS)
    )
    changed_keys = {row[1] for row in changes} - {None}
    unchanged_rows = {
        row
        for row in earlier_rows
        if row[0] not in changed_keys and ("D", *row) not in changes
    }
    assert unchanged_rows | {row[1:] for row in changes if row[0] != "D"} == later_rows
