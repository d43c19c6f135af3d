"""Arrow UDF helpers for processing text columns with bounded memory."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.session import register_module_by_value

register_module_by_value(__name__)

_MAX_SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_udf(
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a string or binary column.

    Each non-empty task calls ``make_processor`` once, then applies the returned function to slices of about 2 MiB.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_processor = cache(make_processor)
        for batch in batches:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy()
            for row_slice in slices_by_size(sizes, _MAX_SLICE_BYTES):
                yield get_processor()(batch[row_slice])

    # The UDF is deterministic. The flag stops the optimiser from duplicating the call wherever its result is used.
    return process_batches.asNondeterministic()


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
