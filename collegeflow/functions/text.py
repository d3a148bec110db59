"""Text expressions: institution-name cleaning and state-code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by name cleaning: ASCII letters, digits, and the six ASCII white-space
# characters (space, tab, newline, vertical tab, form feed, carriage return). Everything
# else, accented letters included, is deleted.
CLEAN_NAME_PATTERN = r"[^0-9A-Za-z \t\n\x0B\f\r]"


def clean_name(col: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and white space.

    Nothing is trimmed or case-folded and null stays null, so ``"École A&M-East"`` becomes
    ``"cole AMEast"`` and different raw names may collapse into one cleaned name.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, CLEAN_NAME_PATTERN, "")


def normalise_state(col: Column | str) -> Column:
    """Trim surrounding blanks and upper-case a state code; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
