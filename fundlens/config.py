"""Business codes and default thresholds of the security master.

Every code table here is tiny and of fixed size, so operators turn them into
``create_map`` literals or small literal frames that Spark can broadcast
without a size check.
"""

from __future__ import annotations

import warnings

# Price types stored in ``prices.price_type_id``.
PRICE_CLEAN = 1
PRICE_DIRTY = 2
PRICE_BID = 4
PRICE_ASK = 5
PRICE_LAST = 6
PRICE_VOLUME = 7

# Labels of the price types, used in load reports.
PRICE_TYPE_LABELS = {1: "clean", 2: "dirty", 4: "bid", 5: "ask", 6: "last", 7: "volume"}

# Price sources: default book, vendor price vector, local vendor, public feed, traded volume.
SOURCE_DEFAULT = 9
SOURCE_VENDOR = 10
SOURCE_LOCAL_VENDOR = 6
SOURCE_PUBLIC = 2
SOURCE_VOLUME = 1

# Position sources: the default book and the custodian's copy.
POSITION_SOURCE_DEFAULT = 4
POSITION_SOURCE_CUSTODIAN = 2

# Rating sources: external, local, internal.
RATING_EXTERNAL = 1
RATING_LOCAL = 2
RATING_INTERNAL = 3
# Country id written on internal-rating rows.
INTERNAL_RATING_COUNTRY = 30

# The USD security-currency id; FX rates are local units per USD.
USD = 13

# FX feed id -> security currency id. Feed ids that are not listed are dropped.
FX_FEED_TO_CURRENCY = {14: 7, 18: 12, 15: 8, 19: 9, 17: 10, 16: 11, 25: 22, 26: 20, 27: 21}

# FX feed ids that every daily load must deliver.
EXPECTED_FX_FEED_IDS = [1, 2, 3, 4, 5, 6, 7, 14, 15, 16, 17, 18, 19, 25, 26, 27]

# Recommendation codes and their labels.
RECOMMENDATION_LABELS = {-1: "sell", 0: "hold", 1: "buy"}

# Transaction types and their labels; 1 and 2 are the trades that move a position.
TRANSACTION_TYPES = {
    1: "buy",
    2: "sell",
    3: "coupon",
    4: "dividend",
    5: "transfer_in",
    6: "transfer_out",
}
TRADE_BUY = 1
TRADE_SELL = 2
TRANSFER_IN = 5
TRANSFER_OUT = 6

# Research-feed estimate accounts.
ESTIMATE_TARGET_PRICE = 39
ESTIMATE_RECOMMENDATION = 43
ESTIMATE_INTERNAL_RATING = 44

# Asset classes, read from characters 9-10 of a security id.
CLASS_EQUITY = "EQ"
CLASS_FIXED = "FI"
CLASS_CASH = "CA"

# Look-back horizons in calendar months; anything else falls back to 3.
HORIZON_MONTHS = {
    "1M": 1,
    "3M": 3,
    "1Q": 3,
    "6M": 6,
    "2Q": 6,
    "3Q": 9,
    "1Y": 12,
    "12M": 12,
    "14M": 14,
    "18M": 18,
    "2Y": 24,
    "3Y": 36,
}
HORIZON_FALLBACK_MONTHS = 3

# Return periodicity in grid rows; anything else falls back to 1.
PERIODICITY_ROWS = {"1d": 1, "5d": 5, "2w": 10, "10d": 10}
PERIODICITY_FALLBACK_ROWS = 1

# Rating scale: score (lower is better) with its notch and its rating bucket.
RATING_SCORES = list(range(-1, 23))
RATING_NOTCHES = [
    "NR", "Cash", "AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-",
    "BB+", "BB", "BB-", "B+", "B", "B-", "CCC+", "CCC", "CCC-", "CC", "C", "D",
]
RATING_BUCKETS = [
    "NR", "Cash", "AAA", "AA", "AA", "AA", "A", "A", "A", "BBB", "BBB", "BBB",
    "BB", "BB", "BB", "B", "B", "B", "CCC", "CCC", "CCC", "CC", "C", "D",
]

# Internal research score -> notch: 0 is not rated, 1..9 climb from CCC+ to BBB,
# and 10..29 are all BBB+.
INTERNAL_SCORE_NOTCHES = {0: "NR", 1: "CCC+", 2: "B-", 3: "B", 4: "B+", 5: "BB-",
                          6: "BB", 7: "BB+", 8: "BBB-", 9: "BBB"}
INTERNAL_SCORE_INVESTMENT_GRADE = (10, 29)
INTERNAL_INVESTMENT_GRADE_NOTCH = "BBB+"

# Vendor price-vector type codes: bond codes load a clean and a dirty price,
# equity codes load the dirty price as the last price.
VENDOR_BOND_CODES = ["S", "M", "LD", "IQ", "IM", "BI", "IS", "91", "93", "94", "95", "LF", "LG"]
VENDOR_EQUITY_CODES = ["CF", "1"]
# Local-id prefixes of vendor-priced securities outside the MX universe.
VENDOR_LOCAL_ID_PATTERN = "^9[1345]_"

# Source priority lists for one price per security and date.
WATERFALL_DEFAULT = [10, 9, 2]
WATERFALL_LOCAL = [6, 10, 9, 2]

# Thresholds.
TARGET_CHANGE_TOL = 0.001
GSCORE_FILE_TOL = 0.005
REVIEW_TOL_BP = 35
REVIEW_Z_THRESHOLD = 1.645
LIQUIDATION_DAYS = 126
PARTICIPATION = 0.25
# Participation rates of daily volume compared in the liquidity review.
PARTICIPATION_RATES = (0.25, 0.20, 0.15, 0.10, 0.05)
LOAD_COUNT_TOL_PCT = 10.0
# Days before the check date searched first for the two newest load dates.
CHECK_LOOKBACK_DAYS = 31
FX_MOVE_TOL_PCT = 10.0
GSCORE_HIGH = 0.75

# Fixed recipients of every non-empty daily change report; a placeholder the
# desk replaces with its own distribution list.
REPORT_RECIPIENTS = ("risk-desk@example.com",)

# Bond funds whose book values are quoted per 100 nominal in the AUM summary.
PER_HUNDRED_FUNDS = [18, 19, 20, 21]


def horizon_months(time_frame: str) -> int:
    """Months of look-back for a horizon code such as ``'3M'`` or ``'1Y'``; an unknown
    code falls back to three months, with a warning."""
    if time_frame not in HORIZON_MONTHS:
        warnings.warn(f"unknown horizon {time_frame!r}; using {HORIZON_FALLBACK_MONTHS} months",
                      stacklevel=2)
    return HORIZON_MONTHS.get(time_frame, HORIZON_FALLBACK_MONTHS)


def periodicity_rows(periodicity: str) -> int:
    """Grid rows between the two prices of one return; an unknown code falls back to
    one row, with a warning."""
    if periodicity not in PERIODICITY_ROWS:
        warnings.warn(f"unknown periodicity {periodicity!r}; using {PERIODICITY_FALLBACK_ROWS} row",
                      stacklevel=2)
    return PERIODICITY_ROWS.get(periodicity, PERIODICITY_FALLBACK_ROWS)
