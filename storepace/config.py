"""Default dates and constants of the planning jobs."""

from __future__ import annotations

import datetime as dt

# First day of transaction history used for sales features and the store curve.
ANALYSIS_START = dt.date(2023, 1, 1)
# First goal day that enters the panel (and its rolling history).
GOAL_START = dt.date(2025, 11, 1)
# Rows on or after this date are the holdout.
HOLDOUT_START = dt.date(2026, 1, 1)
# Associates whose first sale is before this date are long-tenured.
LONG_TENURE_CUTOFF = dt.date(2020, 1, 1)
# Associate ids at or above this text value are house accounts.
HOUSE_ACCOUNT_FLOOR = "999900000"
# Trailing windows in weeks for the rolling history.
ROLLING_WEEKS = (32, 16, 8, 4, 2)
# Exposure hours at which associate and store history weigh equally.
EXPOSURE_PRIOR_HOURS = 40.0
# Weight of the prediction share in the blended goal split.
ALLOCATION_ALPHA = 0.5
# Typical hours used when a store reports midnight.
DEFAULT_OPEN_HOUR = 10
DEFAULT_CLOSE_HOUR = 20
# Training gates on corrected goal hours.
MIN_TRAIN_HOURS = 4
MAX_TRAIN_HOURS = 9
