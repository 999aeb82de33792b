"""Grid cells of 0.01 degree, the location unit of the warehouse marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100


def cell_index(degrees: Column | str) -> Column:
    """Index of the 0.01-degree band holding a latitude or longitude."""
    c = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(c * CELLS_PER_DEGREE).cast("int")


def cell_id(lat: Column | str, lng: Column | str) -> Column:
    """Cell id such as '5011_868': the two band indices joined by '_'."""
    return F.concat_ws("_", cell_index(lat).cast("string"), cell_index(lng).cast("string"))


def cell_center(index: Column | str) -> Column:
    """Centre of a band, in degrees."""
    c = F.col(index) if isinstance(index, str) else index
    return (c + 0.5) / CELLS_PER_DEGREE
