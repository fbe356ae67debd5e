"""Input tables stored at `{data_dir}/{table}.parquet`, as a single file or a directory."""

import logging
import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from slipbook.folders import Folder
from slipbook.schemas import BILLING_TABLES, PRESERVED_SOURCE_TYPES, SCHEMAS

log = logging.getLogger(__name__)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class BillingTables:
    """The four tables of the billing database: boleto, contas, condominios and lojas."""

    slips: DataFrame
    lines: DataFrame
    condominiums: DataFrame
    units: DataFrame


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `df` to the schema of `table`, ignoring column name case.

    Source types are preserved where they affect grouping and sorting: dates stored as timestamps,
    numeric keys, and billing months stored as dates or numbers.

    Raises `MissingColumnError` if a column is missing. Spark would otherwise read it as nulls and
    silently produce empty or incorrect reports.
    """
    schema = SCHEMAS[table]
    if df.schema == schema:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in schema.names if name not in source_fields]
    if missing:
        raise MissingColumnError(
            f"table {table} lacks the columns {', '.join(missing)}"
        )
    return df.select(
        *(_conform_column(source_fields[field.name], field) for field in schema)
    )


def _conform_column(source: StructField, target: StructField) -> Column:
    dtype = source.dataType
    if not isinstance(dtype, PRESERVED_SOURCE_TYPES.get(target.name, ())):
        dtype = target.dataType
    elif isinstance(dtype, TimestampType):
        dtype = TimestampNTZType()
    return F.col(source.name).cast(dtype).alias(target.name)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and conform it to its schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def table_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether `table` exists in `data_dir`."""
    return Folder(spark, data_dir).holds(
        posixpath.basename(table_path(data_dir, table))
    )


def land_table(
    spark: SparkSession, data_dir: str, table: str, fetch: Callable[[], DataFrame]
) -> None:
    """Atomically write the result of `fetch` as `table`, unless the table already exists."""
    folder = Folder(spark, data_dir)
    name = posixpath.basename(table_path(data_dir, table))
    if folder.holds(name):
        log.warning("%s was landed in %s before, and is kept", table, data_dir)
        return
    with folder.temporary_child(".landing") as staging:
        conform_to_schema(fetch(), table).write.parquet(f"{staging.path}/{name}")
        folder.adopt(f"{staging.path}/{name}", name)


def read_billing(spark: SparkSession, data_dir: str) -> BillingTables:
    """Read the four billing tables, conformed to their schemas, listing their files in parallel."""
    read = inheritable_thread_target(spark)(partial(read_table, spark, data_dir))
    with ThreadPoolExecutor() as pool:
        return BillingTables(*pool.map(read, BILLING_TABLES))
