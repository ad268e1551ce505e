"""Fixed-width binning of 64-bit integers, such as timestamps.

``width`` is rounded down to a power of two, so the effective bin width is in ``(width / 2, width]``. This makes
the bin index a single bit shift, which cannot overflow and needs no special handling for negative values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(value: Column | str, width: int) -> Column:
    """Return the 64-bit bin index of a value. The index is monotonically non-decreasing in the value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.shiftright(value.cast("long"), max(width, 1).bit_length() - 1)


def bins_between(start: Column | str, end: Column | str, width: int) -> Column:
    """Return an array of the bin indices covering ``start`` to ``end``, inclusive."""
    return F.sequence(bin_index(start, width), bin_index(end, width))
