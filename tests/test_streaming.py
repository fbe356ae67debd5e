"""Test that streaming results are independent of arrival order and restarts."""

import pytest

from slipbook.catalog import get_all_jobs, render_sql
from slipbook.streaming.base import read_table_stream
from slipbook.streaming.payments import stream_payment_reversals
from slipbook.streaming.slips import CurrentSlips
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_edge_case_tables,
    make_change,
    make_slip,
    write_parquet_file,
)

STREAMING_JOBS = [name for name in get_all_jobs() if name.startswith("stream_")]


def write_stream_file(data_dir, table: str, file_index: int, rows: list[tuple]) -> None:
    write_parquet_file(
        data_dir / f"{table}.parquet" / f"{file_index}.parquet", table, rows
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    changes = make_edge_case_tables()["boleto_alteracoes"]
    for file_index in range(3):
        write_stream_file(
            tmp_path, "boleto_alteracoes", file_index, changes[file_index::3]
        )
    slips = CurrentSlips(spark)
    stream = read_table_stream(spark, str(tmp_path), "boleto_alteracoes", max_bytes=1)
    query = slips.start(stream, availableNow=True)
    query.awaitTermination()

    assert len(query.recentProgress) == 3
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert_matches_sql(slips.read(), render_sql("stream_slip_upsert"), str(tmp_path))


def test_late_arriving_change_retracts_alert(spark, tmp_path):
    paid = make_slip("A", 40, "2026-03", "2026-03-10", "2026-03-05", 100, 100)
    unpaid = make_slip("A", 10, "2026-03", "2026-03-10", None, 100, None)
    alerts = []
    for file_index, batch in enumerate([{1: paid, 3: unpaid}, {2: unpaid}]):
        rows = [make_change(seq, "U", "2026-03-05", row) for seq, row in batch.items()]
        write_stream_file(tmp_path, "boleto_alteracoes", file_index, rows)
        reversals = stream_payment_reversals(
            spark, str(tmp_path), state_dir=str(tmp_path / "state")
        )
        alerts.append(collect_sorted_rows(reversals.select("seq", "tipo")))
    assert alerts == [[(3, "estorno")], [(2, "estorno")]]
