"""Reading free-text roadmap deadlines such as ``Q3 2025`` or ``Preview: q3 2025``.

The first ``Q<1-4> <year>`` in the text wins, in either case and with any run
of white space (no-break space included) between quarter and year. Texts
naming no quarter (``TBD``, ``Shipped``) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_PATTERN = r"(?i)q([1-4])[\s\u00A0]+([0-9]{4})"


def _group(col: str, idx: int) -> Column:
    found = F.regexp_extract(F.col(col), QUARTER_PATTERN, idx)
    return F.when(found != "", found.cast("int"))


def quarter_of(col: str) -> Column:
    return _group(col, 1)


def year_of(col: str) -> Column:
    return _group(col, 2)
