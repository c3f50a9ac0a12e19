"""Text clean-up of category values and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of category text: space, tab, no-break space.
EDGE_BLANKS = " \t\u00a0"


def quoted(name: str) -> Column:
    """A column reference that also works for names containing dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_text(c: Column) -> Column:
    """Strip edge spaces, tabs and U+00A0, then lower-case; null stays null."""
    return F.lower(F.btrim(c, F.lit(EDGE_BLANKS)))
