"""Column expressions for arrays and maps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    flatten,
    floor,
    get,
    map_entries,
    transform,
)

from perigee.functions.names import ColumnOrName


def count_where(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching `predicate` without exploding. Return null for a null array."""
    return array_size(F.filter(array, predicate))


def sorted_array_median(sorted_array: ColumnOrName) -> Column:
    """Return a sorted array's median (mean of the middle pair for even lengths); null if empty."""
    mid_index = (array_size(sorted_array) - 1) / 2
    low, high = (
        get(sorted_array, round_fn(mid_index).cast("int")) for round_fn in (floor, ceil)
    )
    return low / 2 + high / 2


def concat_map_lists(map_col: ColumnOrName, key_field: str) -> Column:
    """Concatenate a map's struct arrays, adding the map key to each struct as `key_field`."""

    def add_key_field(entry: Column) -> Column:
        return transform(
            entry["value"], lambda item: item.withField(key_field, entry["key"])
        )

    entries = F.filter(map_entries(map_col), lambda entry: entry["value"].isNotNull())
    return flatten(transform(entries, add_key_field))
