"""Label and display helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_range_prefix(c: Column | str, n: int = 2) -> Column:
    """Drop the first ``n`` characters of a band label (``d $350,000-1 million``
    becomes ``$350,000-1 million``); null stays null."""
    return F.substring(_col(c), n + 1, 1 << 30)


# Band labels after the two-character prefix: "$5-10 million",
# "$350,000-1 million", "$150,000-350,000".
BAND_PATTERN = r"^\$([0-9][0-9,]*)-([0-9][0-9,]*)( million)?$"


def band_bounds(c: Column | str, prefix: int = 2) -> tuple[Column, Column]:
    """Lower and upper dollar bounds of a loan band label; null when it does not parse.

    A bound written without thousands separators shares the band's
    "million" unit ($5-10 million is 5,000,000 to 10,000,000); one written
    with separators is in dollars ($350,000-1 million).
    """
    label = strip_range_prefix(c, prefix)
    matches = label.rlike(BAND_PATTERN)
    low_text = F.regexp_extract(label, BAND_PATTERN, 1)
    high_text = F.regexp_extract(label, BAND_PATTERN, 2)
    million = F.regexp_extract(label, BAND_PATTERN, 3) == F.lit(" million")
    unit = F.when(million, F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    low = F.regexp_replace(low_text, ",", "").cast("double") * F.when(low_text.contains(","), F.lit(1.0)).otherwise(unit)
    high = F.regexp_replace(high_text, ",", "").cast("double") * F.when(high_text.contains(","), F.lit(1.0)).otherwise(unit)
    return F.when(matches, low), F.when(matches, high)


# Postal codes as typed: five digits, five digits with a four-digit suffix,
# or fewer digits when leading zeros were lost.
ZIP_PATTERN = r"^([0-9]{1,5})(-[0-9]{4})?$"


def five_digit_zip(c: Column | str) -> Column:
    """The five-digit postal code: leading zeros restored, suffix dropped; null
    when the text is not a postal code."""
    z = _col(c)
    return F.when(z.rlike(ZIP_PATTERN), F.lpad(F.regexp_extract(z, ZIP_PATTERN, 1), 5, "0"))


# Latin-1 accented letters and their plain letters, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
PLAIN = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"


def spelling_key(c: Column | str) -> Column:
    """A key under which spellings differing only in case, surrounding blanks
    or accents coincide: accents folded, trimmed, upper-cased."""
    return F.upper(F.trim(F.translate(_col(c), ACCENTED, PLAIN)))


def short_labels(c: Column | str, mapping: dict[str, str]) -> Column:
    """Swap labels found in ``mapping`` for their short form, by key; others pass."""
    if not mapping:
        return _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), _col(c))


def display_format(c: Column | str, kind: str) -> Column:
    """Grouped-digit display text: ``count`` 1,234; ``dollars`` $1,234.57;
    ``thousands`` 1,234.57k; ``percent`` 12.35% (of a fraction)."""
    v = _col(c)
    if kind == "count":
        return F.format_number(v, 0)
    if kind == "dollars":
        return F.concat(F.lit("$"), F.format_number(v, 2))
    if kind == "thousands":
        return F.concat(F.format_number(v, 2), F.lit("k"))
    if kind == "percent":
        return F.concat(F.format_number(v * F.lit(100.0), 2), F.lit("%"))
    raise ValueError(f"unknown display kind {kind!r}")
