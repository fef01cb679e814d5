"""Column references by name, safe for names holding dots, spaces or backticks.

Category levels become column names (for example an admission type with a dot or
a care unit with a slash), so every dynamic reference goes through ``col``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def cols(names) -> list:
    return [col(n) for n in names]
