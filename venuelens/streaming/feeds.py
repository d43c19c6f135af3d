"""Read streaming sources and process them in micro-batches.

Joins with static tables run inside ``foreachBatch``, where adaptive query execution (AQE) can split skewed user or
business keys. AQE is disabled in stateful streaming plans.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from venuelens.schemas import SCHEMAS
from venuelens.sources import files
from venuelens.sources.exports import JSON_FILES, as_exports
from venuelens.sources.lines import read_text_lines
from venuelens.sources.tables import COMPACT_EVERY, Database

BatchHandler = Callable[[DataFrame, int], None]

# Size of the ID range reserved for each micro-batch when numbering raw lines.
_LINE_IDS_PER_BATCH = 10**12


class Pace(NamedTuple):
    """Trigger, batch size and compaction settings for a file stream.

    By default, the stream processes all available files in one batch and stops. With an ``interval`` such as
    '1 minute', it runs until stopped. Files are processed in modification time order. The output of every
    ``compact_every`` batches is compacted into one part, and compacted parts are merged in turn at the same threshold.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    compact_every: int = COMPACT_EVERY

    @property
    def options(self) -> dict[str, str | int]:
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxFileAge": "36500d"}
        return (
            options | {"maxFilesPerTrigger": self.files_per_batch}
            if self.files_per_batch
            else options
        )


DEFAULT_TRIGGER = Pace()


def read_table_stream(input_db: Database, name: str, pace: Pace) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory as a stream with its declared schema.

    Raises ValueError if a ``Table`` with the same name exists. That table takes precedence for all readers, and its
    rows can be replaced, which a file stream cannot track.
    """
    if input_db.table(name).exists():
        raise ValueError(
            f"{input_db.path}/{name} is a written table; a stream needs files that arrive in {name}.parquet"
        )
    if not files.exists(input_db.spark, input_db.plain_path(name)):
        raise FileNotFoundError(f"there is no {input_db.plain_path(name)} to follow")
    # The file source requires a directory unless its path is a glob pattern.
    pattern = f"{files.literal(input_db.path)}/{{{name}.parquet}}"
    return (
        input_db.spark.readStream.schema(SCHEMAS[name])
        .options(**pace.options)
        .parquet(pattern)
    )


def run_stream(
    stream: DataFrame,
    process_batch: BatchHandler,
    output_db: Database,
    name: str,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. An interrupted batch is replayed after a restart."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_db.path}/checkpoints/{name}"
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_export_stream(
    input_db: Database,
    process_batch: BatchHandler,
    output_db: Database,
    name: str,
    pace: Pace,
) -> None:
    """Run a stream over the JSON exports in ``json_lines.parquet``, falling back to raw files."""
    if input_db.has("json_lines"):
        run_stream(
            read_table_stream(input_db, "json_lines", pace),
            process_batch,
            output_db,
            name,
            pace,
        )
    else:
        raw_lines = read_text_lines(
            input_db.spark, input_db.path, JSON_FILES, stream=True, **pace.options
        )
        run_stream(
            raw_lines,
            lambda lines, batch_id: process_batch(
                as_exports(lines, batch_id * _LINE_IDS_PER_BATCH), batch_id
            ),
            output_db,
            name,
            pace,
        )
