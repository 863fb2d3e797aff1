"""Column expressions shared by the swaykit operators.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code
generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names of the force-plate channels, as written in a recording's first line,
# and the column each one is stored under.
CHANNELS = (
    ("time_s", "Time[s]"),
    ("fx", "Fx[N]"),
    ("fy", "Fy[N]"),
    ("fz", "Fz[N]"),
    ("mx", "Mx[Nm]"),
    ("my", "My[Nm]"),
    ("mz", "Mz[Nm]"),
    ("cop_x", "COPx[cm]"),
    ("cop_y", "COPy[cm]"),
)
COP_X_HEADER = "COPx[cm]"
COP_Y_HEADER = "COPy[cm]"

# Text stored in place of a missing text attribute.
NA = "NA"
CONDITION_SEPARATOR = " & "
POOLED_GROUP = "All Conditions"
YOUNG = "Young"
OLD = "Old"

# Sampling interval of the force plate in seconds (100 Hz).
DEFAULT_DT = 0.01


def condition_label(vision: Column | str, surface: Column | str) -> Column:
    """``"<vision> & <surface>"``, with 'NA' for a missing factor and text kept as stored."""
    return F.concat(F.coalesce(F.col(vision) if isinstance(vision, str) else vision, F.lit(NA)),
                    F.lit(CONDITION_SEPARATOR),
                    F.coalesce(F.col(surface) if isinstance(surface, str) else surface, F.lit(NA)))


def header_fields(header: Column | str = "header") -> Column:
    """The column names of a recording, split from its tab-separated header line."""
    return F.split(F.col(header) if isinstance(header, str) else header, "\t")


def header_position(header: Column | str, name: str) -> Column:
    """1-based position of an exact column name in a header line, 0 when absent."""
    return F.array_position(header_fields(header), F.lit(name)).cast("int")


def field_at(fields: Column | str, position: Column) -> Column:
    """Value at a 1-based position of a data line; NULL when the position is 0 or past the end."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.when(position > 0, F.try_element_at(arr, position))


def is_nan_or_null(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def trunc_text(c: Column) -> Column:
    """Integer part of a number as decimal text, truncated toward zero."""
    return c.cast("long").cast("string")
