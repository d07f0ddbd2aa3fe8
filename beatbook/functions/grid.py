"""Column expressions for binning coordinates into square grid cells."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

CELL_METRES = 200


def floor_div(name: str, divisor: int | Column) -> Column:
    """Divide an integer column by ``divisor``, rounding toward negative infinity."""
    return floor(col(name) / divisor).cast("int")


def cell_columns(cell_metres: int | Column = CELL_METRES) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices for the coordinates ``x_m``, ``y_m``."""
    return [
        floor_div("x_m", cell_metres).alias("cell_x"),
        floor_div("y_m", cell_metres).alias("cell_y"),
    ]


def neighbour_offsets() -> Column:
    """Generate ``dx``, ``dy`` offset rows for a cell and its eight neighbours."""
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    return expr(f"inline(array({offsets}))")
