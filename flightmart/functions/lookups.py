"""Fixed lookup values that the business rules name.

These are display names and groupings the product shows; they are data, not
logic, and must match the published labels exactly.
"""

from __future__ import annotations

# Display names for the 30 busiest US airports, shown in search-form labels.
AIRPORT_DISPLAY_NAMES = {
    "ORD": "Chicago O'Hare Intl",
    "ATL": "Atlanta Hartsfield-Jackson",
    "DEN": "Denver Intl",
    "DFW": "Dallas/Fort Worth Intl",
    "PHX": "Phoenix Sky Harbor",
    "LAX": "Los Angeles Intl",
    "CLT": "Charlotte Douglas",
    "LAS": "Las Vegas Harry Reid",
    "MCO": "Orlando Intl",
    "SEA": "Seattle-Tacoma",
    "SFO": "San Francisco Intl",
    "DCA": "Washington Ronald Reagan",
    "BOS": "Boston Logan",
    "LGA": "New York LaGuardia",
    "EWR": "Newark Liberty",
    "DTW": "Detroit Metropolitan",
    "SLC": "Salt Lake City Intl",
    "IAH": "Houston Intercontinental",
    "MIA": "Miami Intl",
    "MSP": "Minneapolis-St. Paul",
    "BNA": "Nashville Intl",
    "FLL": "Fort Lauderdale-Hollywood",
    "JFK": "New York JFK",
    "SAN": "San Diego Intl",
    "PHL": "Philadelphia Intl",
    "BWI": "Baltimore/Washington",
    "AUS": "Austin-Bergstrom",
    "TPA": "Tampa Intl",
    "DAL": "Dallas Love Field",
    "MDW": "Chicago Midway",
}

# Full airline names for the 14 reporting carriers.
CARRIER_FULL_NAMES = {
    "AS": "Alaska Airlines",
    "OO": "SkyWest Airlines",
    "MQ": "Envoy Air",
    "DL": "Delta Air Lines",
    "UA": "United Airlines",
    "AA": "American Airlines",
    "WN": "Southwest Airlines",
    "B6": "JetBlue Airways",
    "NK": "Spirit Airlines",
    "F9": "Frontier Airlines",
    "HA": "Hawaiian Airlines",
    "G4": "Allegiant Air",
    "YX": "Republic Airways",
    "OH": "PSAT Airlines",
}

# Carrier groups for the carrier dimension; every other carrier is regional.
MAJOR_LEGACY_CARRIERS = ["DL", "UA", "AA"]
LOW_COST_CARRIERS = ["WN", "B6", "AS"]

# Cancellation reason codes and their descriptions.
CANCELLATION_REASONS = [
    ("A", "Carrier Cancellation (Airline fault)"),
    ("B", "Weather Cancellation (Meteorological conditions)"),
    ("C", "National Aviation System (ATC / NAS)"),
    ("D", "Security Cancellation (Security breach)"),
    ("N", "Not Cancelled (Scheduled/Completed Flight)"),
]

# US federal holidays: fixed dates as (name, month, day); weekday rules as
# (name, month, ISO weekday with Monday 1, n-th occurrence, -1 for the last).
FIXED_DATE_HOLIDAYS = [
    ("New Year's Day", 1, 1),
    ("Juneteenth National Independence Day", 6, 19),
    ("Independence Day", 7, 4),
    ("Veterans Day", 11, 11),
    ("Christmas Day", 12, 25),
]
WEEKDAY_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, 1, 3),
    ("Washington's Birthday", 2, 1, 3),
    ("Memorial Day", 5, 1, -1),
    ("Labor Day", 9, 1, 1),
    ("Columbus Day", 10, 1, 2),
    ("Thanksgiving", 11, 4, 4),
]
