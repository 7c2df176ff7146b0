"""Default reporting period and other parameters for the named queries."""

from datetime import date

RUN_DATE = date(2024, 11, 20)

# Three full weeks, Monday to Sunday. The third is the holdout for model evaluation.
FIRST_DAY = date(2024, 11, 18)
SECOND_WEEK = date(2024, 11, 25)
THIRD_WEEK = date(2024, 12, 2)
LAST_DAY = date(2024, 12, 8)

# The day after the reporting period. Its events are uploaded but not yet ingested.
UPLOAD_DAY = date(2024, 12, 9)

# The network's largest advertiser.
ADVERTISER = "HQ7M2XK9TB"
