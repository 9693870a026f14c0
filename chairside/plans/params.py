"""Default job parameters.

Reports are stated for a business day; by default that is the close of the
loaded history.  Callers pass their own day for daily runs.
"""

import datetime as dt

REPORT_DAY = dt.date(2025, 11, 30)
REPORT_TIME = dt.datetime(2025, 11, 30, tzinfo=dt.timezone.utc)
REMINDER_DAY = dt.date(2025, 12, 1)
SCHEDULE_START = dt.date(2025, 12, 1)
SCHEDULE_END = dt.date(2025, 12, 14)
RANGE_START = dt.date(2025, 1, 1)
RANGE_END = dt.date(2025, 6, 30)
