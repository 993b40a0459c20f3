"""Reporting parameters of the current warehouse load.

Every clock-dependent value takes these as parameters instead of reading the
wall clock, so a rerun of the same load reproduces the same tables.
"""

from __future__ import annotations

import datetime as dt

# Reference date for ages, recency and the birthdate plausibility bound.
AS_OF = dt.date(2026, 1, 1)
# Load time stamped on every cleansed row.
LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

# Oldest plausible birthdate kept by the cleansing step.
BIRTHDATE_FLOOR = dt.date(1925, 1, 1)
# Oldest birthdate the review check accepts (one year below the load's floor).
BIRTHDATE_CHECK_FLOOR = dt.date(1924, 1, 1)
