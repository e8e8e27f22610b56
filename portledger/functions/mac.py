"""Normalization, validation and formatting of MAC addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    unhex,
    upper,
    when,
)

from portledger.functions import ColumnOrName, column
from portledger.functions.text import strip

MAC_HEX_DIGITS = 12
OUI_DIGITS = 6
# Values of the second hex digit in a locally administered unicast address, which devices randomize for privacy.
RANDOMIZED_MAC_DIGITS = "26AE"
# String lengths of the undelimited, dotted and byte-delimited formats.
VALID_MAC_LENGTHS = (12, 14, 17)
# Hex digits per group for each style: ungrouped, one byte, two bytes and IEEE standard.
STYLES = {"0": 12, "1b": 2, "2b": 4, "ieee": 2}


def normalize(address: ColumnOrName) -> Column:
    """Normalize an address for comparison: trim, remove ASCII punctuation and uppercase. Does not validate."""
    without_colons = replace(column(address), lit(":"))
    # Fast path: the common format only needs its colons removed, and checking for it is far cheaper than the regex.
    is_normalized = F.hex(unhex(without_colons)) == without_colons
    return when(is_normalized, without_colons).otherwise(
        upper(regexp_replace(strip(address), r"\p{Punct}", ""))
    )


def oui(normalized: ColumnOrName) -> Column:
    """Return the OUI (vendor prefix) of a normalized address."""
    return substring(normalized, 1, OUI_DIGITS)


def nic(normalized: ColumnOrName) -> Column:
    """Return the NIC-specific part of a normalized address, which follows the OUI."""
    return substr(normalized, lit(OUI_DIGITS + 1))


def is_complete(normalized: ColumnOrName) -> Column:
    """Check whether a normalized address is exactly 12 hex digits."""
    return column(normalized).rlike(r"^[0-9A-F]{12}\z")


def normalize_if_valid(address: ColumnOrName) -> Column:
    """Normalize an address that has a valid length and only 12 hex digits plus punctuation; otherwise return null."""
    well_formed = column(address).rlike(r"^\p{Punct}*(?:\p{XDigit}\p{Punct}*){12}\z")
    return when(
        length(address).isin(*VALID_MAC_LENGTHS) & well_formed, normalize(address)
    )


def to_integer(normalized: ColumnOrName) -> Column:
    """Convert a normalized address to its 48-bit integer value, or null if it is not exactly 12 hex digits."""
    return when(is_complete(normalized), conv(normalized, 16, 10).cast("bigint"))


def is_hex(text: ColumnOrName) -> Column:
    """Check whether `text` contains only hex digits. True for an empty string."""
    return column(text).rlike(r"^\p{XDigit}*\z")


def is_mac(address: ColumnOrName) -> Column:
    """Check whether a raw address has a valid length and 12 hex digits, with only `:-.` as separators."""
    well_formed = column(address).rlike(r"^\p{XDigit}(?:[:.-]*\p{XDigit}){11}\z")
    return coalesce(length(address).isin(*VALID_MAC_LENGTHS) & well_formed, lit(False))


def is_randomized(address: ColumnOrName, ignore_case: bool = True) -> Column:
    """Check whether the second character indicates a randomized address."""
    digits = (
        RANDOMIZED_MAC_DIGITS + RANDOMIZED_MAC_DIGITS.lower()
        if ignore_case
        else RANDOMIZED_MAC_DIGITS
    )
    return substring(address, 2, 1).isin(*dict.fromkeys(digits))


def randomized_digit(address: ColumnOrName, otherwise: str | None = None) -> Column:
    """Return the second character of a randomized address, preserving case, or `otherwise` for other addresses."""
    return when(is_randomized(address), substring(address, 2, 1)).otherwise(otherwise)


def randomized_marker(address: ColumnOrName) -> Column:
    """Return a check mark for a randomized address, otherwise null."""
    return when(is_randomized(address), "✔")


def group_digits(
    normalized: ColumnOrName, separator: str = "-", group: int = 2
) -> Column:
    """Format the first 12 characters in groups of size `group`: 2 for `AA-BB-...`, 4 for `AABB.CCDD...`."""
    if group < 1 or MAC_HEX_DIGITS % group:
        raise ValueError(f"A group of {group} does not divide {MAC_HEX_DIGITS} digits.")
    groups = [
        substring(normalized, start + 1, group)
        for start in range(0, MAC_HEX_DIGITS, group)
    ]
    return when(column(normalized).isNotNull(), concat_ws(separator, *groups))


def validate_style(style: str) -> None:
    """Raise `ValueError` if `style` is not in `STYLES`."""
    if style not in STYLES:
        raise ValueError(f"Unknown style {style!r}; choose from {', '.join(STYLES)}.")


def format_mac(
    address: ColumnOrName, style: str = "ieee", separator: str = "-"
) -> Column:
    """Format a MAC address in uppercase using one of `STYLES`. Other values, such as IP addresses, are unchanged."""
    validate_style(style)
    return when(
        is_mac(address), group_digits(normalize(address), separator, STYLES[style])
    ).otherwise(column(address))
