"""Text expressions used by the staging jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize(x: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased (`NEW YORK` -> `New york`).

    This is not ``initcap``: only the first character of the whole text is raised.
    """
    x = F.col(x) if isinstance(x, str) else x
    rest = x.substr(F.lit(2), F.length(x))
    return F.concat(F.upper(x.substr(1, 1)), F.lower(rest))


def strip(x: Column | str) -> Column:
    """Removes leading and trailing white space, tabs included."""
    x = F.col(x) if isinstance(x, str) else x
    return F.regexp_replace(x, r"^\s+|\s+$", "")
