"""Default reporting calendar.

Jobs take their dates as arguments instead of reading the system clock, so every run is reproducible. The dates here
are only the defaults for those arguments.
"""

from datetime import date, timedelta

DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Start and end dates, both inclusive.
DateRange = tuple[date, date]

RUN_DATE = date(2024, 6, 3)
FIRST_MART_RUN = date(2023, 11, 13)
FIRST_COLLECTED_DAY = date(2024, 1, 1)
FIRST_FULL_RUN = FIRST_COLLECTED_DAY + WEEK
LAST_COLLECTED_DAY = date(2024, 6, 8)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 5, 6)
