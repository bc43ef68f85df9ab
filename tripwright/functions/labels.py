"""Code-to-label decoders.  Each returns a non-NULL string Column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Meter provider codes and their names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies",
    7: "Helix",
}

# Rate codes and their descriptions.
RATE_CODE_DESCRIPTIONS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Payment type codes and their descriptions.
PAYMENT_TYPE_DESCRIPTIONS = {
    0: "Flex fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Weather conditions, in the order the classifier tests them.
WEATHER_CONDITIONS = ("Snow", "Heavy rain", "Light rain", "Dry", "Unknown")

HEAVY_RAIN_MM = 5.0


def decode(code: Column, labels: dict[int, str]) -> Column:
    """Map a numeric code to its label; any other value or NULL is ``Unknown``.

    The raw value is compared as a double, so a fractional code such as 1.5 is
    Unknown.  A constant map lookup keeps the generated code small.
    """
    lookup = F.create_map(*[x for value, label in labels.items() for x in (F.lit(float(value)), F.lit(label))])
    return F.coalesce(F.try_element_at(lookup, code.cast("double")), F.lit(UNKNOWN))


def vendor_name(code: Column) -> Column:
    return decode(code, VENDOR_NAMES)


def rate_code_description(code: Column) -> Column:
    return decode(code, RATE_CODE_DESCRIPTIONS)


def payment_type_description(code: Column) -> Column:
    return decode(code, PAYMENT_TYPE_DESCRIPTIONS)


def is_store_and_forward(flag: Column) -> Column:
    """True only for exactly ``Y``; never NULL."""
    return flag.eqNullSafe(F.lit("Y"))


def weather_condition(snowfall_cm: Column, precipitation_mm: Column) -> Column:
    """First match wins; a NULL snowfall does not block the rain branches."""
    return (
        F.when(snowfall_cm > 0, F.lit("Snow"))
        .when(precipitation_mm >= HEAVY_RAIN_MM, F.lit("Heavy rain"))
        .when(precipitation_mm > 0, F.lit("Light rain"))
        .when(precipitation_mm.isNotNull(), F.lit("Dry"))
        .otherwise(F.lit("Unknown"))
    )
