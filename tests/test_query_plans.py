"""Test the physical plan properties that jobs need in order to scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.catalog import render_sql
from slipbook.functions.slips import is_settled_or_open
from slipbook.operators import ordering
from slipbook.operators.joins import join_lookup
from slipbook.plans.arrears.aging import arrears_aging
from slipbook.plans.entries import match_condominiums_to_entries, read_entries
from slipbook.plans.exports.dataset import DetailDataset, publish_detail_dataset
from slipbook.plans.ledger import read_ledger, store_ledger
from slipbook.plans.receipts.totals import (
    monthly_collections,
    aggregate_receipts_by_day,
)
from slipbook.plans.reports import per_entry, portfolio
from slipbook.sources.tables import read_table
from tests.compare import assert_matches_sql

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys, configure):
    """Disable auto-broadcast and provide a helper that runs a query and returns its final plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_reports_use_only_equi_joins_and_no_python_udfs(spark, small_dir, plan_of):
    condominiums = read_table(spark, small_dir, "condominios")
    entries = read_entries(spark, small_dir)
    for df in (
        match_condominiums_to_entries(condominiums, entries),
        per_entry.read_unit_summary(spark, small_dir),
        portfolio.report_portfolio_kpis(spark, small_dir),
    ):
        plan = plan_of(df)
        for operator in (
            "Cartesian",
            "NestedLoop",
            "Broadcast",
            "Python",
            "MapInArrow",
            "Expand",
        ):
            assert operator not in plan


def test_ledger_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(aggregate_receipts_by_day(read_ledger(spark, small_dir)))
    scan = next(line for line in plan.splitlines() if "boleto.parquet" in line)
    pushed_filters = scan.split("PushedFilters")[1]
    assert (
        "IsNotNull(datapagamento)" in pushed_filters
        and "Not(In(situacao" in pushed_filters
    )


def test_portfolio_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(portfolio.read_condominium_summary(spark, small_dir))
    assert "mesreferencia" not in plan and "datavencimento" not in plan


def make_skewed_df(spark) -> DataFrame:
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    return spark.range(0, 50_000, numPartitions=8).withColumn("key", key)


def test_skew_join_applies_with_aggregated_lookup(spark, configure, plan_of):
    configure(SMALL_PARTITION_SETTINGS)
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in plan_of(df.join(key_counts, "key"))
    assert "skew=true" in plan_of(join_lookup(df, key_counts, "key"))


def test_reading_one_entry_uses_partition_pruning(
    spark, awkward_dir, tmp_path, plan_of
):
    detail = per_entry.report_slip_detail(spark, awkward_dir)
    dataset = DetailDataset(spark, str(tmp_path))
    dataset.publish(detail)
    entry = "Sol_r 100% [A]"
    assert (
        dataset.read(entry).count()
        == detail.where(F.col("entrada") == entry).count()
        > 0
    )
    plan = plan_of(dataset.read(entry))
    assert "lote" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_materialized_ledger_replaces_source_tables_without_joins(
    spark, awkward_dir, tmp_path, plan_of
):
    store_ledger(spark, awkward_dir, table_dir=str(tmp_path))
    for job in (monthly_collections, arrears_aging):
        result = job(spark, str(tmp_path))
        assert_matches_sql(result, render_sql(job.__name__), awkward_dir)
        assert "Join" not in plan_of(result)
    assert (
        "aberto"
        in plan_of(result).split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_exploded_name_substrings_are_not_broadcast(spark, small_dir, capsys):
    condominiums = read_table(spark, small_dir, "condominios")
    matches = match_condominiums_to_entries(
        condominiums, read_entries(spark, small_dir)
    )
    matches.collect()
    matches.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        "Generate" in plan and "Generate" not in plan.partition("BroadcastExchange")[2]
    )


@pytest.mark.parametrize("forced", ["true", "false"])
def test_skew_join_applies_when_followed_by_group_by_on_join_key(
    spark, configure, plan_of, forced
):
    configure(
        {
            **SMALL_PARTITION_SETTINGS,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
        }
    )
    df = make_skewed_df(spark)
    joined = join_lookup(df, df.groupBy("key").count(), "key")
    assert "skew=true" in plan_of(joined.groupBy("key").sum("id", "count"))


def test_slip_detail_is_not_checkpointed_for_small_entries(
    spark, small_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", lambda _: pytest.fail("stored")
    )
    plan = plan_of(
        per_entry.report_slip_detail(spark, small_dir).where("entrada = 'Solar'")
    )
    assert "ExistingRDD" not in plan
    assert publish_detail_dataset(spark, small_dir).count() > 0


def test_entry_filter_is_pushed_down_to_control_table(spark, small_dir, capsys):
    per_entry.report_slip_detail(spark, small_dir).where("entrada = 'Solar'").explain(
        "formatted"
    )
    assert "EqualTo(condominio,Solar)" in capsys.readouterr().out


@pytest.mark.parametrize("window_rows", [3, ordering.MAX_WINDOW_ROWS])
def test_publishing_twice_joins_each_row_once(
    spark, awkward_dir, monkeypatch, window_rows
):
    joined_count = spark.sparkContext.accumulator(0)
    original_join = per_entry.named_slips

    @F.udf("boolean")
    def count_row(is_reported, _entry):
        joined_count.add(int(bool(is_reported)))
        return True

    def instrumented_join(*tables) -> DataFrame:
        return original_join(*tables).where(
            count_row.asNondeterministic()(is_settled_or_open(), "entrada")
        )

    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    monkeypatch.setattr(per_entry, "named_slips", instrumented_join)
    totals = publish_detail_dataset(spark, awkward_dir)
    assert_matches_sql(totals, render_sql("publish_detail_dataset"), awkward_dir)
    assert joined_count.value == sum(row.registros for row in totals.collect()) > 0
