"""Default reporting dates and other job parameters."""

from datetime import date

# The as-of date for snapshots and merges, and the last run date in the stored history.
RUN_DATE = date(2023, 7, 15)
LAST_STORED_RUN = date(2023, 6, 30)
RUN_DATE_AFTER_LOAD = date(2023, 7, 31)
ROLLBACK_TARGET_DATE = date(2023, 4, 10)

# The period close date for time-travel reports, and the order date range they compare.
QUARTER_CLOSE = date(2023, 3, 31)
FIRST_COMPARED_ORDER_DAY = date(2023, 1, 1)
LAST_COMPARED_ORDER_DAY = date(2023, 1, 31)
FIRST_MONTH_CLOSE = date(2020, 7, 31)
SETTLING_AGE_DAYS = (0, 1, 3, 7, 14, 30, 90)

MANUAL_RUN_DATES = (date(2023, 1, 20), date(2023, 2, 5), date(2023, 4, 10), RUN_DATE)
SCHEDULE_DATES = (date(2023, 7, 14), date(2023, 7, 15), date(2023, 7, 16))
REFRESH_DATES = (QUARTER_CLOSE, date(2023, 4, 30), date(2023, 5, 31), LAST_STORED_RUN)
CLOSING_DATES = (date(2021, 12, 31), date(2022, 12, 31), RUN_DATE)

RANKING_YEAR = 2021
TRACED_PURCHASE_ID = 55

TRAIN_BEFORE = date(2023, 1, 1)
FORECAST_FROM = date(2023, 6, 3)

BACKFILL_BATCHES = 3
