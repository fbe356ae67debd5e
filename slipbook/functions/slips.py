"""Predicates and derived columns for payment slips."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes from the billing database.
OPEN_STATUS = 10
EXCLUDED_STATUSES = (20, 30)

# Report labels for payment kind, slip status and unit standing.
KIND_UNPAID = "Saldo em Aberto"
KIND_OVERPAID = "Pagou a mais (juros/multa)"
KIND_UNDERPAID = "Pagou a menos (desconto/parcial)"
KIND_EXACT = "Pago exato"
STATUS_SETTLED = "Baixado"
STATUS_OPEN = "Em Aberto"
STATUS_OTHER = "Outro"
DELINQUENT = "Inadimplente"
GOOD_STANDING = "Adimplente"


def is_reportable() -> Column:
    """Check that the status is not excluded. A null status yields null, so filters drop it too."""
    return ~F.col("situacao").isin(*EXCLUDED_STATUSES)


def is_open() -> Column:
    """Check whether the slip is awaiting payment, regardless of its due date."""
    return (F.col("situacao") == OPEN_STATUS) & F.col("datapagamento").isNull()


def is_paid() -> Column:
    """Check for a payment date, which is all that portfolio metrics need to count a slip paid."""
    return F.col("datapagamento").isNotNull()


def is_settled() -> Column:
    """Check whether the slip has both a payment date and a paid amount."""
    return is_paid() & F.col("valorpagamento").isNotNull()


def is_settled_or_open() -> Column:
    """Check whether the slip is settled or open, the two states in the slip detail report."""
    return is_settled() | is_open()


def is_late(as_of: date) -> Column:
    """Check whether the slip was due before `as_of` and is still open or was paid late."""
    return (F.col("datavencimento") < as_of) & (is_open() | (payment_delay() > 0))


def is_overdue_on(day: date) -> Column:
    """Check whether the slip was past due and unpaid at the start of `day`."""
    return (F.col("datavencimento") < day) & (
        is_open() | (F.col("datapagamento") >= day)
    )


def payment_delay() -> Column:
    """Return the days from due date to payment date, negative for an early payment."""
    return F.datediff("datapagamento", "datavencimento")


def days_past_due(as_of: date) -> Column:
    """Return the days from the due date to `as_of`."""
    return F.datediff(F.lit(as_of), "datavencimento")


def due_month() -> Column:
    """Truncate the due date to the first day of its month."""
    return F.trunc("datavencimento", "month")


def is_overpaid() -> Column:
    """Check whether the paid amount exceeds the billed amount, even by a fraction of a cent."""
    return F.col("valorpagamento") > F.col("valor")


def is_underpaid() -> Column:
    """Check whether the paid amount is less than the billed amount."""
    return F.col("valorpagamento") < F.col("valor")


def excess_amount() -> Column:
    """Return the paid amount minus the billed amount, unrounded."""
    return F.col("valorpagamento") - F.col("valor")


def rounded_excess_amount() -> Column:
    """Round `excess_amount` to two decimals, with ties rounded away from zero."""
    return excess_amount().cast("decimal(18,2)")


def payment_difference() -> Column:
    """Return the rounded overpayment or underpayment for a settled slip, otherwise null."""
    return F.when(is_settled(), rounded_excess_amount())


def payment_kind() -> Column:
    """Classify the slip as unpaid, overpaid, underpaid or paid exactly, using unrounded amounts."""
    return (
        F.when(~is_settled(), KIND_UNPAID)
        .when(is_overpaid(), KIND_OVERPAID)
        .when(is_underpaid(), KIND_UNDERPAID)
        .otherwise(KIND_EXACT)
    )


def slip_status() -> Column:
    """Return the status label. Settlement overrides the status code, which is often stale."""
    return (
        F.when(is_settled(), STATUS_SETTLED)
        .when(F.col("situacao") == OPEN_STATUS, STATUS_OPEN)
        .otherwise(STATUS_OTHER)
    )


def slip_labels() -> dict[str, Column]:
    """Return the three slip classification columns for `DataFrame.withColumns`."""
    return {
        "difvalor": payment_difference(),
        "tipodif": payment_kind(),
        "status": slip_status(),
    }


def unit_standing(open_slip_count: Column) -> Column:
    """Label a unit as delinquent if it has any open slips, otherwise as in good standing."""
    return F.when(open_slip_count > 0, DELINQUENT).otherwise(GOOD_STANDING)


def slip_number_prefix() -> Column:
    """Strip the slip number's last four digits. Slips issued together share this prefix."""
    slip_number = F.col("nossonumcnab").cast("string")
    return F.left(slip_number, F.length(slip_number) - 4)
