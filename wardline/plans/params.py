"""Fixed parameters the packaged jobs run with.

The registry's fixed clock and the filters of the standard listings.
Operators take these as arguments; only the packaged jobs fix them.
"""

import datetime as dt

# The dataset's fixed clock: visits and requests are judged against it.
NOW = dt.datetime(2024, 1, 15, 12, 0, 0)
TODAY = NOW.date()

# Date range of the standard appointment and billing listings (both ends included).
LISTING_START = dt.date(2024, 1, 1)
LISTING_END = dt.date(2024, 1, 31)

# Availability search date and time.
SEARCH_DATE = dt.date(2024, 1, 20)
SEARCH_TIME = "10:00:00"

# Checkout pricing.
TAX_RATE = 0.05
DISCOUNT_RATE = 0.0
