"""Column expressions for strings. IDs and labels are compared exactly, with no implicit trimming or case folding."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import isnull, translate, trim, when

from cashweir.functions.columns import ColumnOrName, as_column

UNCLASSIFIED = "Unclassified"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces. Tabs and non-breaking spaces are not blank."""
    return isnull(text) | (trim(text) == "")


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(~is_blank(text), as_column(text))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, so that non-ASCII characters (such as the Kelvin sign) never map to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_category(category: ColumnOrName) -> Column:
    """Trim the category, defaulting to ``Unclassified`` if it is blank."""
    return when(is_blank(category), UNCLASSIFIED).otherwise(trim(category))
