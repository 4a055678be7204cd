"""Column expressions that type, normalise and validate staged transaction text.

Everything here is a ``Column -> Column`` builder made of built-in Spark functions, so it
runs inside whole-stage code generation and composes into any projection or filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schema import NUMERIC_TYPES, TEXT_LIMITS

# Local-part and domain characters of an accepted e-mail address: Unicode letters, decimal
# digits, underscore, dot and hyphen; the suffix allows letters, digits and underscore.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]+\z"

# A stored phone number: ten ASCII digits, the first 6-9.
PHONE_PATTERN = r"^[6-9][0-9]{9}\z"

# Timestamp text: date, optional 'T' or space plus HH:MM:SS, optional fraction, optional
# zone designator (Z or an offset) which is ignored: the group holds what stands before it.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?|\z))"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)

# A plain decimal numeral with optional sign and surrounding spaces.
NUMERAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- phone numbers

def ascii_digits(raw) -> Column:
    """Only the characters 0 to 9 of a text."""
    return F.regexp_replace(_col(raw), r"[^0-9]+", "")


def normalize_phone(raw, digits=None) -> Column:
    """Ten-digit national number, or NULL.

    The branch is chosen on the raw text; the length test and the slice use only its
    ASCII digits: a '91' or '+91' prefix needs 12+ digits (digits 3-12 are kept), a
    leading '0' needs 11+ (digits 2-11), anything else exactly 10. ``digits`` is a column that
    holds them already (see ``ascii_digits``), so that they are not cut out once per use.
    """
    raw = _col(raw)
    digits = ascii_digits(raw) if digits is None else _col(digits)
    n = F.length(digits)
    return (
        F.when(raw.startswith("91") | raw.startswith("+91"), F.when(n >= 12, F.substring(digits, 3, 10)))
        .when(raw.startswith("0"), F.when(n >= 11, F.substring(digits, 2, 10)))
        .otherwise(F.when(n == 10, digits))
    )


def is_valid_phone(norm) -> Column:
    """True for a normalised phone of ten digits starting 6-9; NULL input gives NULL."""
    return _col(norm).rlike(PHONE_PATTERN)


# ---------------------------------------------------------------- e-mail addresses

def normalize_email(raw) -> Column:
    """Strip leading and trailing U+0020 spaces only, then lower-case (Unicode)."""
    return F.lower(F.btrim(_col(raw), F.lit(" ")))


def is_valid_email(norm) -> Column:
    """True when the whole normalised address is local@domain.suffix."""
    return _col(norm).rlike(EMAIL_PATTERN)


# ---------------------------------------------------------------- timestamps

def parse_timestamp(raw) -> Column:
    """Parse ISO-like text to TIMESTAMP_NTZ; NULL for NULL or unparseable text.

    Accepts a date, optionally 'T' or a space and a time, an optional fraction (cut to
    microseconds) and an optional zone designator that is ignored without shifting. One
    regular expression validates the shape and cuts the zone off (no match gives empty text,
    which is no time); the calendar check is the cast itself.
    """
    return F.regexp_extract(_col(raw), TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def timestamp_is_bad(raw) -> Column:
    """True when non-NULL text does not parse; NULL text is not bad."""
    raw = _col(raw)
    return raw.isNotNull() & parse_timestamp(raw).isNull()


# ---------------------------------------------------------------- stored-schema rules

def fit_text(raw, limit: int) -> Column:
    """Cut text to ``limit`` characters when the excess is only spaces, else keep it."""
    raw = _col(raw)
    excess_is_spaces = F.rtrim(F.substring(raw, limit + 1, 2147483647), F.lit(" ")) == ""
    return F.when((F.length(raw) > limit) & excess_is_spaces, F.substring(raw, 1, limit)).otherwise(raw)


def text_violation(raw, limit: int) -> Column:
    """True when text exceeds ``limit`` characters with anything but spaces."""
    return F.coalesce(F.length(F.rtrim(_col(raw))) > limit, F.lit(False))


def parse_decimal(raw, precision: int, scale: int) -> Column:
    """Plain decimal numeral to DECIMAL(p, s), rounded half away from zero; NULL if invalid."""
    raw = _col(raw)
    typed = F.btrim(raw, F.lit(" ")).try_cast(f"decimal({precision},{scale})")
    return F.when(raw.rlike(NUMERAL_PATTERN), typed)


def decimal_violation(raw, precision: int, scale: int) -> Column:
    """True when non-NULL text is not a numeral or overflows the stored decimal."""
    raw = _col(raw)
    return raw.isNotNull() & parse_decimal(raw, precision, scale).isNull()


def schema_violation(prefix: str = "") -> Column:
    """True when any raw field breaks a length or numeric rule of the stored schema."""
    checks = [text_violation(prefix + name, limit) for name, limit in TEXT_LIMITS.items()]
    checks += [decimal_violation(prefix + name, p, s) for name, (p, s) in NUMERIC_TYPES.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
