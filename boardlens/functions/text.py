"""Text columns used as model inputs and in the export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more word characters: Unicode letters,
# numbers and underscore.  Combining marks are not word characters, so a
# decomposed accent splits a word.  Java's (?U)\w would count marks as word
# characters, hence the explicit class.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Unicode white space, as Python's str.isspace() defines it: ASCII blanks,
# the separators U+001C to U+001F, NEL and the Z categories.  trim() only
# strips spaces.
WHITE_SPACE_CLASS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"
_LEADING_SPACE = "^" + WHITE_SPACE_CLASS + "+"
_TRAILING_SPACE = WHITE_SPACE_CLASS + "+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_text(title="title", description="description") -> Column:
    """Title, one space and description, with NULL as the empty string."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(description), F.lit("")))


def strip_unicode(text) -> Column:
    """Remove Unicode white space at both ends."""
    stripped = F.regexp_replace(_col(text), _LEADING_SPACE, "")
    return F.regexp_replace(stripped, _TRAILING_SPACE, "")


def code_points(text) -> Column:
    """Number of Unicode code points (Spark's length counts code points)."""
    return F.length(_col(text))


def tokens(text) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
