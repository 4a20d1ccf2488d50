"""Default parameters of the report jobs.

The service answered every report against the database clock.  Batch jobs
take the clock as a parameter instead, so a rerun gives the same answer; when
a job is started without one it reports as of ``REPORT_CLOCK`` (a wall-clock
instant inside the stored readings' range).  ``EVENTS_CLOCK`` plays the same
role for reports over the generic event table.
"""

import datetime as dt

REPORT_CLOCK = "2025-03-30 14:37:30"
EVENTS_CLOCK = "2024-01-29 14:37:30"

# Whole range of the stored readings, used by the range reports by default.
RANGE_START = "2025-03-03 00:00:00"
RANGE_END = "2025-04-02 00:00:00"
FIRST_DAY = "2025-03-03"
LAST_DAY = "2025-04-01"

# The zone whose wall clock anchors fleet-wide reports and unregistered gauges.
FLEET_ZONE = "Europe/Warsaw"

HOUR = dt.timedelta(hours=1)
TEN_MINUTES = dt.timedelta(minutes=10)
