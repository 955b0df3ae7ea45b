"""Formats, placeholders and bounds for a shop that sells in Poland. Adapt this file for other shops."""

import datetime

from tablewash.functions.dates import DOT_FORMAT, ISO_FORMAT, SLASH_FORMAT

# Date formats used in string columns.
DAY_FIRST_LAYOUTS = (DOT_FORMAT, SLASH_FORMAT)
DATE_LAYOUTS = (ISO_FORMAT, *DAY_FIRST_LAYOUTS)

# Characters allowed in names: ASCII, Polish and Western European letters, apostrophe, space and hyphen.
NAME_ALPHABET = "A-Za-zĄĆĘŁŃÓŚŹŻąćęłńóśźżÀ-ÿ' -"

# An alias account (a technical duplicate) has this marker in place of the "@" in its email.
ALIAS_MARKER = "_dup@"

# Placeholder address ("none") entered for customers who provide no email.
PLACEHOLDER_EMAIL = "brak@sklep.example"

# Phone numbers: the national format, the digit count range for any country, and the missing-value placeholder.
PHONE_PREFIX = "+48"
PHONE_LENGTH = 9
PHONE_DIGIT_RANGE = (9, 15)
UNKNOWN_PHONE = "unknown"

# Postal codes: the national format, and the placeholder ("to be verified") for codes that do not match it.
POSTAL_CODE_PATTERN = "[0-9]{2}-[0-9]{3}"
UNVERIFIED_POSTAL_CODE = "do weryf"

# Maximum length of a city mapping entry, in characters.
MAX_CITY_LENGTH = 50

# Bounds for plausible dates and ages.
EARLIEST_BIRTH = datetime.date(1900, 1, 1)
EARLIEST_LAUNCH = datetime.date(1990, 1, 1)
ADULT_AGE = 18

# The only order status that does not require a payment method.
CANCELLED = "Cancelled"

# Status of an order awaiting fulfillment.
OPEN_STATUS = "Processing"

# Canonical product categories, and the English synonyms in use for three of them.
CATEGORIES = (
    "Elektronika",
    "Moda damska",
    "Moda męska",
    "Dom i wnętrza",
    "Uroda",
    "Sport",
    "Dziecko",
    "Akcesoria",
)
ENGLISH_CATEGORIES = {
    "electronics": "Elektronika",
    "women fashion": "Moda damska",
    "beauty": "Uroda",
}

# Placeholder product ("archived / no data") for order items whose product is missing from the catalogue.
PLACEHOLDER_PRODUCT_ID = -1
PLACEHOLDER_PRODUCT = {
    "product_name": "Produkt zarchiwizowany / brak danych",
    "category": "Nieznana",
    "brand": "Nieznana",
    "unit_price": 0,
    "unit_cost": 0,
    "is_active": False,
    "needs_review": False,
}
