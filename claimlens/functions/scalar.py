"""Small scalar expressions: ratios, value maps, clipping, text folding."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; a zero or NULL divisor gives NULL."""
    top = num.cast("double")
    if scale != 1.0:
        top = top * F.lit(float(scale))
    return F.try_divide(top, den.cast("double"))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def map_values(value: Column, mapping: Mapping[str, int | float | str]) -> Column:
    """Look a value up in a literal map; values not in it, and NULL, give NULL."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), value)


# Codes of the gender and feedback levels used by correlation screens.
GENDER_CODES = {"Male": 0, "Female": 1}
FEEDBACK_CODES = {"Poor": 0, "Average": 1, "Good": 2}


def clip_lower(value: Column, floor: float = 0.0) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL."""
    return F.when(value < F.lit(floor), F.lit(floor)).otherwise(value)


def empty_to_null(value: Column) -> Column:
    """Text that is exactly '' becomes NULL."""
    return F.nullif(value, F.lit(""))


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters (U+00C0 to U+024F) whose canonical decomposition
    is a plain ASCII letter followed by combining marks, and those letters."""
    accented, plain = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        if (ch == ch.lower() and len(parts) > 1 and parts[0].isascii()
                and parts[0].isalpha()
                and all(unicodedata.combining(c) for c in parts[1:])):
            accented.append(ch)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


ACCENTED, UNACCENTED = _accent_table()


def fold_text(value: Column) -> Column:
    """Trim white space (no-break spaces included), lower-case, remove accents.

    An accent may be part of its letter or a mark of its own after it.
    """
    trimmed = F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.regexp_replace(F.translate(F.lower(trimmed), ACCENTED, UNACCENTED), r"[\u0300-\u036F]+", "")
