"""Default reporting period for jobs called from Python.

Jobs never read the system clock, so reruns are deterministic. The CLI does read it, and passes the
current time to each job unless another time is specified.
"""

from datetime import date, datetime

RUN_TIME = datetime(2026, 3, 2, 6, 0, 0)
AS_OF = RUN_TIME.date()

# First day of complete billing history, and the latest weekly run covered by the change log.
HISTORY_START = date(2024, 1, 1)
LATEST_RUN_TIME = datetime(2026, 5, 11, 6, 0, 0)

# Timestamp of the second slip extract.
LATER_EXTRACT_TIME = datetime(2026, 4, 27, 6, 0, 0)
