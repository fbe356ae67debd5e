"""Input table builders for the tests. All names, numbers and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slipbook.schemas import SCHEMAS
from tests.spreadsheets import make_control_workbook

EDGE_CASE_NAMES = [
    "Solar",
    "Solar",
    "Solar II",
    "Solar III",
    "SOLAR ",
    " Solar",
    "Sol_r 100% [A]",
    "D'Ouro & <Filhos>",
    "Pátio A/B",
    "Pátio A/B",
    "Vila\tVerde",
    "Bloco: *B?",
    "Ninho 🏠 Ninho",
    "Torre " + "Alta " * 60,
    "",
    None,
]


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write `rows` to a single Parquet file using the schema of `table_name`."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_tables_with_source_types(folder: Path) -> str:
    """Write four open slips of amount 100 with numeric keys and timestamp due dates.

    Two of the slips differ only in the hour they are due.
    """
    write_tables(folder, condominios=[(1, "Solar")], controle=[("Solar", True)])
    units = {"idcond": [1, 1, 1], "numloja": [101, 2, 10]}
    slips = {
        "nossonumcnab": [200, 30, 30, 4],
        "situacao": [10] * 4,
        "mesreferencia": [202602] * 4,
        "datavencimento": [datetime(2026, 2, 10, hour) for hour in (0, 9, 8, 0)],
        "datapagamento": pa.nulls(4, pa.timestamp("us")),
        "valor": [100] * 4,
        "valorpagamento": pa.nulls(4, pa.int64()),
    }
    tables = {
        "boleto": slips,
        "contas": {"nossonumcnab": [200, 30, 4], **units},
        "lojas": units,
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return str(folder)


def make_slip(
    slip_number, status, billing_month, due_date, paid_date, amount, paid_amount
) -> tuple:
    """Build a `boleto` row from ISO date strings and numeric amounts."""
    dates = (
        iso_date and date.fromisoformat(iso_date) for iso_date in (due_date, paid_date)
    )
    amounts = (
        None if value is None else Decimal(str(value))
        for value in (amount, paid_amount)
    )
    return (slip_number, status, billing_month, *dates, *amounts)


def make_change(
    seq: int, operation: str, changed_at: str, row: tuple, received_at: str = ""
) -> tuple:
    """Build a `boleto_alteracoes` row. `received_at` defaults to `changed_at`."""
    timestamps = map(datetime.fromisoformat, (changed_at, received_at or changed_at))
    return (seq, operation, *timestamps, *row)


def make_single_unit_tables(
    slips: list[tuple], extra_slip_numbers: list[str] = ()
) -> dict[str, list[tuple]]:
    """Build tables that bill all `slips` and `extra_slip_numbers` to unit 101 of "Solar"."""
    return {
        "boleto": slips,
        "contas": [
            (number, 1, "101")
            for number in {*extra_slip_numbers, *(row[0] for row in slips)}
        ],
        "condominios": [(1, "Solar")],
        "lojas": [(1, "101")],
        "controle": [("Solar", True)],
    }


def make_example_tables() -> dict[str, list[tuple]]:
    """Build a 15-slip dataset, small enough to compute the expected reports by hand."""
    slip_numbers_by_unit = {
        (1, "101"): ["B01", "B02", "B03", "B03", "B04"],
        (1, "102"): ["B05", "B06", "B07"],
        (1, "103"): ["B08", "B09", "B10", "B11"],
        (2, "101"): ["B12"],
        (3, "101"): ["B13"],
        (1, "999"): ["B15"],
    }
    control_rows = [
        ("Solar", True),
        ("Solar", True),
        ("Solar Norte", True),
        ("Torre Vazia", True),
        ("Vila Azul", False),
        ("Vila", None),
    ]
    return {
        "boleto": [
            make_slip("B01", 40, "2025-12", "2025-12-10", "2025-12-30", 100, 100),
            make_slip("B02", 40, "2026-01", "2026-01-05", "2026-01-15", 100, 110.5),
            make_slip("B03", 10, "2026-02", "2026-02-10", None, 1200, None),
            make_slip("B04", 10, "2026-02", "2026-02-20", None, 50, 20),
            make_slip("B05", 10, "2026-01", "2026-01-10", "2026-01-09", 200, 190),
            make_slip("B06", 40, "2026-02", "2026-02-10", "2026-02-10", 200, None),
            make_slip("B07", 40, "2026-03", "2026-03-10", "2026-03-10", 200, 200.004),
            make_slip("B08", 20, "2026-01", "2026-01-10", "2026-01-10", 300, 300),
            make_slip("B09", 30, "2026-02", "2026-02-10", "2026-02-10", 300, 300),
            make_slip("B10", None, "2026-03", "2026-03-10", "2026-03-10", 300, 300),
            make_slip("B11", 40, "2026-04", "2026-04-10", None, 300, None),
            make_slip("B12", 10, "2025-11", "2025-11-15", None, 400, None),
            make_slip("B13", 10, "2026-01", "2026-01-10", None, 500, None),
            make_slip("B14", 10, "2026-01", "2026-01-10", None, 600, None),
            make_slip("B15", 10, "2026-01", "2026-01-10", None, 700, None),
        ],
        "contas": [
            (number, *unit)
            for unit, slip_numbers in slip_numbers_by_unit.items()
            for number in slip_numbers
        ],
        "condominios": [
            (1, "Solar"),
            (2, "Solar Norte"),
            (3, "Vila Azul"),
            (4, "Torre Vazia"),
        ],
        "lojas": [
            *(unit for unit in slip_numbers_by_unit if unit != (1, "999")),
            (1, "104"),
            (4, "101"),
        ],
        "controle": control_rows,
        "planilhas": [
            ("lista.xlsx", datetime(2026, 2, 1), make_control_workbook(control_rows))
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate random tables with many nulls, duplicates, key conflicts and boundary values."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_random_slip(slip_number: str) -> tuple:
        month_start = date(rng.randint(2024, 2026), rng.randint(1, 12), 1)
        due_date = rng.choice(
            [month_start + timedelta(rng.choice([-1, 0, 1, 9]))] * 12
            + [date(2026, 3, 2) - timedelta(rng.choice([0, 1, 30, 31, 90, 360, 361]))]
            * 3
            + [date(1900, 1, 1), date(2205, 5, 5)]
        )
        paid_date = rng.choice(
            [
                None,
                due_date + timedelta(rng.choice([-40, -1, 0, 1, 7, 30, 31, 95, 366])),
            ]
        )
        amount = Decimal(
            rng.choice(["100", "100", "100", "110.005", "500", "500.01", "0", "-7.5"])
        )
        payment_delta = Decimal(
            rng.choice(["0", "0.004", "0.005", "-0.005", "2.5", "12.34", "-30"])
        )
        billing_months = [f"{due_date:%Y-%m}"] * 8 + [
            f"{due_date:%m/%Y}",
            "2025-13",
            "1899-12",
            "2025-01\n",
            "",
        ]
        status = rng.choice([10, 10, 10, 40, 40, 40, 50, 20, 30])
        values = (
            slip_number,
            status,
            rng.choice(billing_months),
            due_date,
            paid_date,
            amount,
            paid_date and amount + payment_delta,
        )
        return tuple(map(maybe_null, values))

    def make_random_change(seq: int) -> tuple:
        changed_at = datetime(2026, 3, 2, 6) + timedelta(
            rng.choice([0, 1, 7, 29, 30, 31, 35, 60])
        )
        received_at = changed_at + timedelta(
            seconds=rng.choice([-1, 0, 86400, 86401, 900_000])
        )
        slip_number = rng.choice(slip_numbers[-40:] + slip_numbers[-1:] * 20)
        operation = rng.choice("IIUUUUD")
        row = (
            (slip_number, *[None] * 6)
            if operation == "D"
            else make_random_slip(slip_number)
        )
        return (seq, operation, changed_at, received_at, *row)

    def make_random_agreement(agreement_id: int) -> tuple:
        effective_date = date(rng.randint(2024, 2026), rng.choice([2, 5, 9]), 1)
        rates = (Decimal(rng.choice(["0", "0.01", "0.02", "0.0333"])) for _ in range(2))
        return (
            agreement_id,
            *map(maybe_null, (rng.choice(condominium_ids), effective_date, *rates)),
        )

    slip_numbers = [f"{n:05}" for n in range(600)] + [
        "00001 ",
        "0000x",
        "0000X",
        "",
        "o'ne",
    ]
    unit_numbers = ["101", "101 ", "0101", "LJ 7", "lj 7", "Ç1", "ｱ", "🏠", ""]
    condominium_ids = [1] * 8 + list(range(1, len(EDGE_CASE_NAMES) + 2))
    units = [
        (maybe_null(rng.choice(condominium_ids)), maybe_null(rng.choice(unit_numbers)))
        for _ in range(70)
    ]
    billed_numbers = rng.sample(slip_numbers, 590) + rng.sample(slip_numbers, 20)
    control_rows = [(name, True) for name in EDGE_CASE_NAMES]
    control_rows += [
        (name, True) for name in ("Ninho", "a", "  ", "solar_ii", "Solaar I", "Nenhum")
    ]
    control_rows += [("Solar", False), ("Sol", None), ("Torre", False)]
    file_names = [
        "relatorio_solar_20260105_060000.xlsx",
        "relatorio_solar_20260111_235959.xlsx",
        "relatorio_solar_ii_20260113_060000.xlsx",
        "relatorio_Solar_20260119_060000.xlsx",
        "relatorio_solar_20260126_06000.xlsx",
        "relatorio_solar_20260202_060000.XLSX",
        "relatorio_solar_20260209_060000.xlsx\n",
        "relatorio_solar_20260230_060000.xlsx",
        "relatorio_sol_r_100%_[a]_20260301_060000.xlsx",
        ".relatorio_solar_20260216_060000.xlsx",
        "~$x_2026012026010520260105.xlsx",
    ]
    modified_at = datetime(2026, 2, 1)
    tables = {
        "boleto": add_duplicates_and_shuffle(
            [
                make_random_slip(n)
                for n in slip_numbers[:-10] + rng.sample(slip_numbers, 60)
            ]
        ),
        "contas": add_duplicates_and_shuffle(
            [(maybe_null(number), *rng.choice(units)) for number in billed_numbers]
        ),
        "condominios": add_duplicates_and_shuffle(
            [*enumerate(EDGE_CASE_NAMES, start=1), (1, "Solar II"), (None, "Solar IV")]
        ),
        "lojas": add_duplicates_and_shuffle(units[:60] + [(2, "never billed")]),
        "controle": add_duplicates_and_shuffle(control_rows),
        "planilhas": [
            ("all.xlsx", modified_at, make_control_workbook(control_rows)),
            ("empty.xlsx", modified_at, b""),
        ],
        "arquivos_saida": [(name, 100, modified_at) for name in file_names]
        + [("relatorio_solar_20260223_060000.xlsx", 0, modified_at)],
        "boleto_alteracoes": add_duplicates_and_shuffle(
            [make_random_change(3 * n) for n in range(240)]
        ),
    }
    reissued_slips = [
        make_random_slip(number) for number in rng.sample(slip_numbers, 90)
    ]
    return tables | {
        "boleto_posterior": add_duplicates_and_shuffle(
            tables["boleto"][80:] + reissued_slips
        ),
        "encargos": [
            make_random_agreement(agreement_id)
            for agreement_id in rng.sample(range(60), 60)
        ],
    }
