"""Helpers for normalizing condominium names and deriving file and sheet names."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report files are named {prefix}_{slug}_{yyyyMMdd_HHmmss}.xlsx.
ENTRY_PREFIX = "relatorio"
DETAIL_PREFIX = "boletos"
CONSOLIDATED_PREFIX = "consolidado_geral"
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"
WORKBOOK_SUFFIX = ".xlsx"

MAX_SHEET_NAME_LENGTH = 30
INVALID_SHEET_NAME_CHARS = "[]:*?/\\"
MAX_FILE_NAME_BYTES = 255


def is_not_blank(name: Column | str) -> Column:
    """Check whether the name contains any non-space character."""
    return F.trim(name) != ""


def ignoring_case(name: Column | str) -> Column:
    """Normalize a name to match a database collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(name))


def slug(name: Column | str) -> Column:
    """Lowercase a name and replace spaces with underscores for use in file names."""
    return F.lower(F.translate(name, " ", "_"))


def entry_file_name(prefix: str, entry: Column | str, run_time: datetime) -> Column:
    """Build the file name of an entry's workbook for the run at `run_time`."""
    return F.concat(
        F.lit(f"{prefix}_"), slug(entry), F.lit(_file_name_suffix(run_time))
    )


def consolidated_file_name(run_time: datetime) -> str:
    """Build the file name of the portfolio workbook for the run at `run_time`."""
    return CONSOLIDATED_PREFIX + _file_name_suffix(run_time)


def _file_name_suffix(run_time: datetime) -> str:
    return f"_{run_time:{RUN_STAMP_FORMAT}}{WORKBOOK_SUFFIX}"


def is_safe_file_name(name: Column) -> Column:
    """Check whether the name is safe from path traversal and valid on common file systems."""
    return ~name.rlike(r"[/\\\x00-\x1f]") & (
        F.octet_length(name) <= MAX_FILE_NAME_BYTES
    )


def sheet_name(entry: Column | str) -> Column:
    """Truncate an entry to the sheet name limit and replace invalid characters with underscores."""
    truncated = F.substring(entry, 1, MAX_SHEET_NAME_LENGTH)
    return F.translate(
        truncated, INVALID_SHEET_NAME_CHARS, "_" * len(INVALID_SHEET_NAME_CHARS)
    )
