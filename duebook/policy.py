"""Default business parameters for the jobs, which callers can override."""

from datetime import date
from decimal import Decimal

# Reporting calendar: start of history, last financial close, and the next quarter's close.
HISTORY_START = date(2021, 1, 1)
LAST_CLOSE = date(2024, 6, 30)
NEXT_CLOSE = date(2024, 9, 30)

# Models train on rows before this date and score rows on or after it.
SCORING_START = date(2023, 7, 1)

# The early-payment programme: 2% off for paying within 10 days of the invoice date.
DISCOUNT_RATE = Decimal("0.02")
DISCOUNT_DAYS = 10

# The service-level objective (SLO) for approving an invoice.
APPROVAL_TARGET_DAYS = 7

# The non-compounding fee rate that a vendor could charge for each day of late payment.
DAILY_LATE_FEE = Decimal("0.0005")
