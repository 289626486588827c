"""Column expressions for handling null, empty and blank strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.conditions import all_of


def is_blank(text: Column) -> Column:
    """Check for null, empty or only Unicode whitespace. Non-breaking spaces are not blank."""
    return text.isNull() | text.rlike(r"\A\p{javaWhitespace}*\z")


def all_non_empty(*columns: str) -> Column:
    """Build a filter for rows in which none of the ``columns`` is null or empty."""
    return all_of(F.col(name) != "" for name in columns)


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def upper_case(text: Column | str) -> Column:
    """Uppercase ``text`` using locale-independent Unicode rules.

    Plain ``upper`` uses the JVM locale, and the Turkish locale maps ``i`` to a dotted capital.
    """
    return F.upper(F.replace(text, F.lit("i"), F.lit("I")))
