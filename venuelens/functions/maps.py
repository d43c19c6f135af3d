"""Conversion of sparse map columns to dense arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def values_at(sparse_map: Column, keys: Sequence[str]) -> Column:
    """Return the values for the given distinct keys, in order, with null where a key is missing or the map is null.

    Each Spark map lookup is a linear scan. Zipping with a map of the requested keys needs only one scan.
    """
    key_map = F.from_json(
        F.lit(json.dumps(dict.fromkeys(keys))), "map<string, boolean>"
    )
    zipped = F.map_zip_with(
        key_map,
        F.coalesce(sparse_map, F.create_map()),
        lambda _key, _placeholder, value: value,
    )
    return F.slice(F.map_values(zipped), 1, len(keys))
