"""Default parameters of the jobs.

Every job takes these as keyword arguments; the values here are only the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 12, 31)
TRACKER_SINCE = dt.date(2025, 5, 1)
SLICE_FROM = dt.date(2025, 6, 1)
RECEIPTS_SINCE = dt.date(2025, 1, 1)
GP_SINCE = dt.date(2023, 1, 1)
FX_DATE = dt.date(2025, 12, 31)

# Office codes of ordering companies: company_id 3001 + i maps to entry i mod 12.
COMPANY_OFFICES = ("DXB", "AUH", "RUH", "JED", "DMM", "BOM", "SHA", "RTM", "HAM", "MCT", "KWI", "DOH")
COMPANY_ID_BASE = 3001

# Case sizes: unit-of-measure text (exact) -> inner units per order unit.
UOM_FACTORS = {"CASE OF 6": 6, "CASE OF 11": 11, "CASE OF 12": 12, "CASE OF 24": 24, "CASE OF 32": 32}

# Charge categories by upper(trim(charge)).
CHARGE_CATEGORIES = {
    "OCEAN FREIGHT": "freight",
    "AIR FREIGHT": "freight",
    "INLAND HAULAGE": "freight",
    "THC ORIGIN": "origin",
    "PICKUP": "origin",
    "DOCUMENTATION FEE": "origin",
    "THC DESTINATION": "destination",
    "CUSTOMS CLEARANCE": "destination",
    "DELIVERY": "destination",
    "STORAGE": "ancillary",
    "INSURANCE": "ancillary",
}

# Exception thresholds in days.
BOOKING_THRESHOLDS = {"green_max": 7, "yellow_min": 7, "yellow_max": 10, "red_min": 10}
TRANSIT_THRESHOLDS = {"yellow_min": 0, "yellow_max": 3, "red_min": 3}
CUSTOMS_THRESHOLDS = {"green_max": 2, "yellow_min": 2, "yellow_max": 5, "red_min": 5}

# Lead-time targets in days for the segment scores.
SCORE_TARGETS = {"placement": 5, "booking": 7, "customs": 3}
COMMITTED_BUFFER_DAYS = 15
EDD_BUFFER_DAYS = 3
PENDING_WINDOW_DAYS = 90

# Offices whose invoice numbers are normalised to two dash parts.
INVOICE_NORMALIZE_OFFICES = ("DXB", "AUH")

# General-ledger accounts.
ACCRUAL_ACCOUNT = 215500
LOAN_ACCOUNTS = (131010, 131020, 131030, 231010, 231020, 231030)
REVENUE_ACCOUNTS = (400000, 499999)
COST_ACCOUNTS = (500000, 599999)

# Intercompany report grants: (email, entity); entity ALL means every pair.
IC_GRANTS = (("global@example.com", "ALL"), ("local@example.com", "GAE1"))

# Fixed hub that names land shipments' ports, countries and regions.
LAND_HUB = "Jebel Ali"

# Last day whose rates convert customs values.
CUSTOMS_FX_DATE = dt.date(2025, 9, 30)

# Base (office) currency of customs values; rates to it and to USD are in the rate table.
BASE_CURRENCY = "AED"

# Largest dimension, in bytes of its rows' values, that a job broadcasts to every task.
BROADCAST_MAX_BYTES = 64 << 20

# First day of the report calendar, and its week start (Spark weekday numbering: Monday 0 ... Sunday 6;
# the reports start weeks on Thursday).
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_WEEK_START = 3
