"""Column-name normalization of the source's CSV header titles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REMOVED = re.compile(r"[()/]")


def normalize_header(title: str) -> str:
    """Trim, lower-case, turn each remaining space into ``_``, then delete ``(``, ``)`` and ``/``.

    Other punctuation stays: 'Days for shipping (real)' gives 'days_for_shipping_real' and 'x-y'
    stays 'x-y'.
    """
    return _REMOVED.sub("", title.strip().lower().replace(" ", "_"))


def normalize_header_column(title: Column) -> Column:
    """The same rule as :func:`normalize_header`, as a Spark expression over a column of titles."""
    trimmed = F.regexp_replace(title, r"^\s+|\s+$", "")
    return F.regexp_replace(F.regexp_replace(F.lower(trimmed), " ", "_"), "[()/]", "")
