"""Square grid cells of the map plane.

A cell index is the exact floor of a coordinate divided by the cell size, so
x = -1 lies in cell -1, 249.5 in cell 0 and 250 in cell 1.  The label of a
cell is '(cell_x,cell_y)' with no blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_SIZE = 250


def is_finite(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cell_index(col: str | Column, size: int = CELL_SIZE) -> Column:
    """Cell index of one coordinate; a NaN or infinite value fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | is_finite(c), F.floor(c / F.lit(float(size))).cast("int")).otherwise(
        F.raise_error(F.lit("grid cell of a non-finite position"))
    )


def cell_label(cell_x: str | Column = "cell_x", cell_y: str | Column = "cell_y") -> Column:
    x = F.col(cell_x) if isinstance(cell_x, str) else cell_x
    y = F.col(cell_y) if isinstance(cell_y, str) else cell_y
    return F.concat(F.lit("("), x.cast("string"), F.lit(","), y.cast("string"), F.lit(")"))


def with_cells(df, size: int = CELL_SIZE, x: str = "pos_x", y: str = "pos_y"):
    """Adds integer cell_x and cell_y; labels are added only where a job prints them."""
    return df.withColumns({"cell_x": cell_index(x, size), "cell_y": cell_index(y, size)})
