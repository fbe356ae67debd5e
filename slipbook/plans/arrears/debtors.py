"""Debtor rankings and groups of jointly billed units, used to prioritize collections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import safe_divide, total
from slipbook.functions.slips import is_open
from slipbook.operators.components import with_component
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_running_sums
from slipbook.plans.ledger import read_open_ledger
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import materialize
from slipbook.sources.tables import read_table

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def debtors(open_ledger: DataFrame) -> DataFrame:
    """Return the open slip count and balance of each unit with a positive balance."""
    return (
        open_ledger.groupBy(*UNIT_KEY)
        .agg(F.count("*").alias("boletos"), total("valor").alias("valor"))
        .where(F.col("valor") > 0)
    )


def get_top_debtors(debts: DataFrame, top_n: int) -> DataFrame:
    """Return each condominium's `top_n` debtors with their share of its total debt.

    Spark applies the limit before the shuffle, which avoids a full sort of large condominiums.
    """
    debts = materialize(debts)
    rank_window = Window.partitionBy("idcond").orderBy(F.desc("valor"), "numloja")
    condominium_totals = debts.groupBy("idcond").agg(F.sum("valor").alias("owed"))
    return (
        debts.withColumn("posicao", F.row_number().over(rank_window))
        .where(F.col("posicao") <= top_n)
        .join(condominium_totals, "idcond")
        .withColumn("participacao", safe_divide("valor", "owed"))
        .select("idcond", "posicao", "numloja", "boletos", "valor", "participacao")
    )


def classify_debtors_abc(debts: DataFrame) -> DataFrame:
    """Classify debtors by descending balance as A (first 80% of debt), B (next 15%) or C."""
    debts = debts.select(*UNIT_KEY, "valor")
    ranked = with_running_sums(
        debts,
        {"posicao": F.lit(1), "acumulado": F.col("valor")},
        [],
        [-F.col("valor"), *UNIT_KEY],
    )
    total_debt = ranked.agg(F.sum("valor")).scalar()
    preceding_debt = F.col("acumulado") - F.col("valor")
    return ranked.withColumn(
        "classe",
        F.when(preceding_debt * 100 < total_debt * CLASS_A_PERCENT, "A")
        .when(preceding_debt * 100 < total_debt * CLASS_B_PERCENT, "B")
        .otherwise("C"),
    )


def find_jointly_billed_groups(slips: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each billed unit to a connected component of units linked by shared slips.

    A slip's units are linked only to its minimum node rather than pairwise. They all belong to the
    same component, so the slip's open amount is attributed to that node to avoid double counting.
    """
    lines = lines.dropna(subset=UNIT_KEY)
    node = F.concat_ws("/", *UNIT_KEY).alias("node")
    open_slips = slips.where(is_open()).distinct().select(SLIP_NUMBER, "valor")
    shared_slips = (
        lines.distinct().groupBy(SLIP_NUMBER).count().where(F.col("count") > 1)
    )
    shared_or_open = (
        shared_slips.select(SLIP_NUMBER)
        .union(open_slips.select(SLIP_NUMBER))
        .distinct()
    )
    slip_nodes = materialize(
        join_lookup(lines, shared_or_open, SLIP_NUMBER, "left_semi")
        .select(SLIP_NUMBER, node)
        .distinct()
    )
    min_nodes = slip_nodes.groupBy(SLIP_NUMBER).agg(F.min("node").alias("a"))
    edges = join_lookup(
        slip_nodes.withColumnRenamed("node", "b"), min_nodes, SLIP_NUMBER
    )
    node_balances = (
        join_lookup(open_slips, min_nodes, SLIP_NUMBER)
        .groupBy(F.col("a").alias("node"))
        .agg(F.sum("valor").alias("valor"))
    )
    units = (
        lines.select(*UNIT_KEY)
        .distinct()
        .select("*", node)
        .join(node_balances, "node", "left")
    )
    return _with_group_totals(materialize(with_component(units, edges)))


def _with_group_totals(members: DataFrame) -> DataFrame:
    group_totals = members.groupBy("component").agg(
        F.min(F.struct(*UNIT_KEY)).alias("head"),
        F.count("*").alias("unidades"),
        total("valor").alias("valor_grupo"),
    )
    return join_lookup(members, group_totals, "component").select(
        *UNIT_KEY,
        F.col("head.idcond").alias("grupo_idcond"),
        F.col("head.numloja").alias("grupo_numloja"),
        "unidades",
        "valor_grupo",
    )


@job
def top_debtors(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """List the units with the largest open balances in each condominium."""
    return get_top_debtors(debtors(read_open_ledger(spark, data_dir)), top)


@job
def arrears_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every debtor in the portfolio an ABC class by cumulative share of debt."""
    return classify_debtors_abc(debtors(read_open_ledger(spark, data_dir)))


@job
def link_units_by_shared_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units that share slips, directly or transitively, and report their combined debt."""
    slips = read_table(spark, data_dir, "boleto")
    lines = read_table(spark, data_dir, "contas")
    return find_jointly_billed_groups(slips, lines)
