"""Default dates and timestamps for table jobs.

The values are fixed so that rerunning a job on the same tables returns the same rows.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 3, 1, 12)
REPLAY_TIME = datetime(2025, 3, 2, 12)
REPORT_DAY = date(2024, 12, 31)
TRAINING_CUTOFF = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 1)
HISTORY_CUTOFF = "2024-10-01_00-00"
