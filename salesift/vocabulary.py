"""The shop's reference values, shared by the audit, cleanup and verification."""

# Order statuses in lifecycle order, and their accepted alternative spellings.
STATUSES = ("new", "paid", "shipped", "delivered", "cancelled")
STATUS_ALIASES = {"canceled": "cancelled"}
CANCELLED = "cancelled"

# The countries that the shop sells to, with their two-letter codes.
COUNTRY_CODES = {
    "Poland": "PL",
    "Germany": "DE",
    "Ukraine": "UA",
    "Czechia": "CZ",
    "Netherlands": "NL",
    "Spain": "ES",
}
COUNTRIES = tuple(COUNTRY_CODES)
