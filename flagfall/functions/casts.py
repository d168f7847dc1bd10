"""Safe casts from source file types to canonical types. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast also accepts "1e3", "2d" and "NaN", which are invalid in a taximeter export.
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TYPES = ("int", "bigint")


def clean_numeric_string(text: Column) -> Column:
    """Return trimmed ``text`` if it is a plain decimal (optional sign, digits, optional fraction), otherwise null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed)


def cast_to_canonical(value: Column, source_type: str, target_type: str) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``.

    Only whole numbers are cast to integers, since truncation could turn an invalid ID into a valid one.
    """
    if source_type == target_type:
        return value
    if source_type == "string" and target_type == "double":
        return clean_numeric_string(value).try_cast(target_type)
    if source_type == "string" and target_type in _INTEGER_TYPES:
        return F.regexp_replace(clean_numeric_string(value), r"\.0+\z", "").try_cast(
            target_type
        )
    if (
        source_type.startswith(("float", "double", "decimal"))
        and target_type in _INTEGER_TYPES
    ):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return value.try_cast(target_type)
