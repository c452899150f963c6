"""Style refs, SKUs and barcodes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lpad,
    replace,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    unhex,
    when,
)

from stockfeed.functions.sizes import SLOTS

REF_LENGTH = 6
PARENT_SKU_LENGTH = 9
SLOT_DIGITS = 3
SLOT_SUFFIXES = tuple(f"{slot:0{SLOT_DIGITS}d}" for slot in SLOTS)
EAN_DIGITS = 13
PLACEHOLDER_EAN = "0" * EAN_DIGITS

# Partition column for tables partitioned by branch, and its value for a null branch.
BRANCH_FOLDER = "branch_folder"
NO_BRANCH = "no-branch"
_ESCAPE_PREFIX = "hex-"

# CR, LF, and the Unicode line and paragraph separators.
_LINE_ENDINGS = "\r\n\u2028\u2029"


def parent_sku(style_ref: Column | str, colour_suffix: Column | str) -> Column:
    """Build the SKU of a style-colour; null if the colour has no SKU suffix."""
    return concat(style_ref, colour_suffix)


def size_sku(parent: Column | str, slot: Column | str) -> Column:
    """Build the SKU of a size; just the three-digit slot if there is no parent SKU."""
    return concat_ws("", parent, lpad(slot, SLOT_DIGITS, "0"))


def ends_in_slot(col_name: str) -> str:
    """Return a SQL predicate that checks whether the SKU in ``col_name`` ends in a slot suffix."""
    suffixes = ", ".join(f"'{suffix}'" for suffix in SLOT_SUFFIXES)
    return f"right({col_name}, {SLOT_DIGITS}) IN ({suffixes})"


def strip_slot_suffix(col_name: str) -> str:
    """Return a SQL expression that strips the slot suffix from the size SKU in ``col_name``."""
    return f"left({col_name}, length({col_name}) - {SLOT_DIGITS})"


def extract_style_ref(sku: Column | str) -> Column:
    """Extract the style ref prefix from a SKU."""
    return substring(sku, 1, REF_LENGTH)


def normalize_ref(ref: Column | str) -> Column:
    """Trim a ref and restore the leading zeros that spreadsheets drop."""
    trimmed = trim(ref)
    is_short = length(trimmed).between(1, REF_LENGTH - 1)
    return when(is_short, lpad(trimmed, REF_LENGTH, "0")).otherwise(trimmed)


def normalize_key(key: Column | str) -> Column:
    """Strip trailing spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(rtrim(key), string.ascii_lowercase, string.ascii_uppercase)


def encode_branch_folder(branch: Column) -> Column:
    """Encode a branch as a partition folder name that is unique and valid on every file system.

    Values made of uppercase letters and digits are unchanged. Any other value, such as 'a' or 'A ',
    becomes 'hex-' followed by its hex-encoded bytes.
    """
    escaped = coalesce(concat(lit(_ESCAPE_PREFIX), F.hex(branch)), lit(NO_BRANCH))
    return when(branch.rlike(r"\A[A-Z0-9]+\z"), branch).otherwise(escaped)


def decode_branch_folder(folder: Column) -> Column:
    """Decode a folder name produced by ``encode_branch_folder``."""
    unescaped = unhex(substr(folder, lit(len(_ESCAPE_PREFIX) + 1))).cast("string")
    return when(folder.startswith(_ESCAPE_PREFIX), unescaped).when(
        folder != NO_BRANCH, folder
    )


def strip_line_endings(text: Column | str) -> Column:
    """Remove all line endings, including embedded ones."""
    for ending in _LINE_ENDINGS:
        text = replace(text, lit(ending))
    return text


def is_well_formed_ean(ean: Column) -> Column:
    return ean.rlike(rf"\A[0-9]{{{EAN_DIGITS}}}\z")


def ean_rejection_reason(col_name: str) -> Column:
    """Return the reason a marketplace would reject the barcode in ``col_name``; null if valid."""
    ean = col(col_name)
    weighted_digits = " + ".join(
        f"{1 if position % 2 else 3} * (ascii(substring({col_name}, {position}, 1)) - ascii('0'))"
        for position in range(1, EAN_DIGITS + 1)
    )
    return (
        when(ean.isNull() | (ean == ""), "missing")
        .when(~is_well_formed_ean(ean), "malformed")
        .when(ean == PLACEHOLDER_EAN, "placeholder")
        .when(expr(f"({weighted_digits}) % 10 != 0"), "bad_check_digit")
    )
