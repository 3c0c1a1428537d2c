"""Fixed reporting time for the predefined queries. Models and jobs take the current time as an argument."""

from datetime import datetime

REPORTING_TIME = datetime(2026, 6, 16)
REPORTING_DATE = REPORTING_TIME.date()
