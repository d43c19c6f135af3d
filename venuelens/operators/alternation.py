"""Blocked alternating least squares (ALS) that fits several models at once, with one shuffle per half-step.

Users and businesses are assigned to blocks by index. A block holds its ids' ratings, receives the other side's factor
vectors, solves for its own, and sends each vector once to every block that needs it. Fewer blocks therefore mean less
shuffled data. To support large blocks, each is stored and solved in rating partitions (*pieces*), and each model
solves them in separate tasks.

A *hot* id has too many ratings for one block. Its ratings are stored with the non-hot ids on the other side, whose
blocks send it partial normal equations instead of their vectors. The partial equations sum to the same system, so the
number of blocks and the hot threshold affect only performance, never the fitted model.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.operators.matrices import to_list_array
from venuelens.operators.ratings import KINDS
from venuelens.session import settled, register_module_by_value, get_task_count

register_module_by_value(__name__)

SEED = 5

_ITERATIONS_PER_CHECKPOINT = 5
_SYSTEMS_AT_ONCE = 2048
_ENTRIES_PER_BATCH = 4096
_PAIRS_AT_ONCE = 250_000
# Without regularisation, an id with fewer ratings than factors would have no unique solution.
_MIN_REGULARISER = 1e-9

# Message topics: input vectors for a block, partial normal equations, or one side's output factors.
_VECTORS, _EQUATIONS, _USERS, _BUSINESSES = "vectors", "equations", *KINDS
# ``slot`` identifies the destination (one block of one run), and ``piece`` the sending partition.
_MESSAGE_SCHEMA = "slot int, topic string, piece int, ids binary, payload binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "topic": pa.string(),
        "piece": pa.int32(),
        "ids": pa.binary(),
        "payload": pa.binary(),
    }
)
_FACTORS_SCHEMA = "kind string, idx int, factors array<float>"


class Run(NamedTuple):
    """Hyperparameters for one of the models that are fitted together."""

    rank: int
    regulariser: float


class _RatingPartition(NamedTuple):
    """A partition's ids, their rating entries, and the routing table for their vectors.

    Ids are sorted by ascending entry count with hot ids last, and entries follow the same order. An entry's ``owner``
    is an index into ``ids``, and its ``other`` is an index into ``others``.
    """

    piece: int
    owner: np.ndarray
    ids: np.ndarray
    n_ratings: np.ndarray
    others: np.ndarray
    other: np.ndarray
    other_is_far: np.ndarray
    weight: np.ndarray
    stars: np.ndarray
    sent: np.ndarray
    sent_to: np.ndarray


_PACKED_DTYPES = dict.fromkeys(
    ("ids", "others", "other", "sent", "sent_to"), "int32"
) | {
    "n_ratings": "int64",
    "other_is_far": "bool",
    "weight": "int64",
    "stars": "float64",
}
_PARTITION_SCHEMA = "kind string, piece int, owner array<int>, " + ", ".join(
    f"{name} binary" for name in _PACKED_DTYPES
)

# An entry is a user-business pair keyed by one of its ids. Entries are shuffled to their partition in columnar batches.
_ENTRY_DTYPES = {"idx": "int32"} | {
    name: _PACKED_DTYPES[name]
    for name in ("n_ratings", "other", "other_is_far", "weight", "stars")
}
_ENTRY_BATCH_SCHEMA = "kind string, piece int, " + ", ".join(
    f"{name} binary" for name in _ENTRY_DTYPES
)
_ENTRY_BATCH_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "piece": pa.int32()}
    | dict.fromkeys(_ENTRY_DTYPES, pa.binary())
)


def rating_blocks(
    pairs: DataFrame,
    ids: DataFrame,
    n_blocks: int,
    pieces_per_block: int,
    hot_ratings: int,
) -> DataFrame:
    """Build and materialise one row per side and piece. A piece belongs to block ``piece % n_blocks``.

    ``ids`` has kind, idx and n_ratings. ``pairs`` has idx and n_ratings for both kinds, plus the count (weight) and
    sum (stars) of the pair's ratings.
    """
    n_pieces = n_blocks * pieces_per_block

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for kind, other_kind in permutations(KINDS):
                yield _partition_entries(
                    kind,
                    _build_side_entries(chunk, kind, other_kind, hot_ratings),
                    n_pieces,
                )

    def partition_hot_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for kind in KINDS:
                yield _partition_entries(
                    kind, chunk.filter(pc.equal(chunk["kind"], kind)), n_pieces
                )

    # A zero-weight placeholder entry ensures that each hot id appears in a block.
    hot_ids = ids.filter(F.col("n_ratings") > hot_ratings).select(
        "kind", "idx", "n_ratings"
    )
    hot_ids = hot_ids.selectExpr(
        "*", "0 as other", "false as other_is_far", "0 as weight", "0 as stars"
    )
    entry_batches = pairs.mapInArrow(partition_pairs, _ENTRY_BATCH_SCHEMA).union(
        hot_ids.mapInArrow(partition_hot_ids, _ENTRY_BATCH_SCHEMA)
    )
    grouped = entry_batches.repartitionById(
        _choose_num_partitions(pairs, n_pieces), "piece"
    ).groupBy("kind", "piece")
    return settled(
        grouped.applyInArrow(
            lambda group: _pack_partition(group, n_blocks, hot_ratings),
            _PARTITION_SCHEMA,
        )
    )


def run_als_iterations(
    blocks: DataFrame,
    n_blocks: int,
    runs: Sequence[Run],
    output_iterations: Sequence[int],
) -> Iterator[tuple[int, DataFrame]]:
    """Run ALS, yielding the iteration number and ``kind, idx, factors`` of all ids at each of ``output_iterations``.

    Users are solved last in each iteration. ``factors`` concatenates an id's vectors from all runs.
    """
    n_slots = n_blocks * len(runs)
    last_iteration = max(output_iterations)
    n_tasks = _choose_num_partitions(blocks, n_slots)
    schema = StructType.fromDDL(_MESSAGE_SCHEMA)
    slots = F.sequence(F.col("piece") % n_blocks, F.lit(n_slots - 1), F.lit(n_blocks))
    blocks = blocks.withColumn("slot", F.explode(slots))
    blocks_by_kind = {
        kind: blocks.filter(F.col("kind") == kind).repartitionById(n_tasks, "slot")
        for kind in KINDS
    }

    def build_initial_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, slot in enumerate(batch["slot"].to_pylist()):
                piece = _unpack_partition(batch, row)
                yield from _build_outgoing_messages(
                    piece,
                    _init_factors(piece.ids, runs[slot // n_blocks].rank),
                    slot,
                    n_blocks,
                )

    def apply_half_step(messages: DataFrame, kind: str, iteration: int) -> DataFrame:
        output_topic = kind if iteration in output_iterations else None
        should_send = (iteration, kind) != (last_iteration, _USERS)

        def solve_slot(
            key: tuple, packed_pieces: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            slot = key[0].as_py()
            return _run_half_step(
                packed_pieces,
                incoming,
                runs[slot // n_blocks],
                slot,
                n_blocks,
                output_topic,
                should_send,
            )

        grouped_blocks = blocks_by_kind[kind].toDF(*blocks.columns).groupBy("slot")
        return grouped_blocks.cogroup(
            messages.repartitionById(n_tasks, "slot").groupBy("slot")
        ).applyInArrow(solve_slot, schema)

    messages, is_output = blocks_by_kind[_USERS].mapInArrow(
        build_initial_messages, schema
    ), F.col("topic").isin(_USERS, _BUSINESSES)
    iterations_since_checkpoint = 0
    for iteration in range(1, last_iteration + 1):
        for kind in (_BUSINESSES, _USERS):
            messages = apply_half_step(messages, kind, iteration)
        iterations_since_checkpoint += 1
        if (
            iteration in output_iterations
            or iterations_since_checkpoint == _ITERATIONS_PER_CHECKPOINT
        ):
            messages, iterations_since_checkpoint = settled(messages), 0
        if iteration in output_iterations:
            yield iteration, _assemble_factors(messages.filter(is_output), len(runs))
            messages = messages.filter(~is_output)


def _choose_num_partitions(df: DataFrame, n_groups: int) -> int:
    """Choose the shuffle partition count. The minimum is two, because Spark would reshuffle a single partition."""
    return max(2, min(n_groups, get_task_count(df.sparkSession)))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches so that the resulting entry batches are large enough to compress well."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= _PAIRS_AT_ONCE:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def _build_side_entries(
    pairs: pa.Table, kind: str, other_kind: str, hot_ratings: int
) -> pa.Table:
    """Build the entries for one side. A hot id keeps only the entries whose other id is also hot."""
    is_hot, other_is_hot = (
        pairs[f"{side}_n_ratings"].to_numpy() > hot_ratings
        for side in (kind, other_kind)
    )
    owner_columns = {name: pairs[f"{kind}_{name}"] for name in ("idx", "n_ratings")}
    other_columns = {
        "other": pairs[f"{other_kind}_idx"],
        "other_is_far": other_is_hot & ~is_hot,
    }
    return pa.table(
        {
            **owner_columns,
            **other_columns,
            "weight": pairs["weight"],
            "stars": pairs["stars"],
        }
    ).filter(~is_hot | other_is_hot)


def _partition_entries(kind: str, entries: pa.Table, n_pieces: int) -> pa.RecordBatch:
    idx = entries["idx"].to_numpy()
    order = np.lexsort((idx, idx % n_pieces))
    pieces, starts = np.unique(idx[order] % n_pieces, return_index=True)
    piece_indices = [order[start:end] for start, end in pairwise([*starts, len(order)])]
    columns = (
        entries[name].to_numpy().astype(dtype) for name, dtype in _ENTRY_DTYPES.items()
    )
    packed_columns = (
        [_to_bytes(values[indices]) for indices in piece_indices] for values in columns
    )
    return pa.record_batch(
        [[kind] * len(pieces), pieces, *packed_columns],
        schema=_ENTRY_BATCH_ARROW_SCHEMA,
    )


def _pack_partition(
    entry_batches: pa.Table, n_blocks: int, hot_ratings: int
) -> pa.Table:
    column_chunks = (
        [_from_bytes(packed, dtype) for packed in entry_batches[name]]
        for name, dtype in _ENTRY_DTYPES.items()
    )
    entries = pa.table(
        list(map(np.concatenate, column_chunks)), names=list(_ENTRY_DTYPES)
    )
    entries = entries.append_column(
        "hot", pc.greater(entries["n_ratings"], hot_ratings)
    )
    _, owner, entry_counts = np.unique(
        entries["idx"].to_numpy(), return_inverse=True, return_counts=True
    )
    entries = entries.take(
        np.lexsort(
            (
                entries["other"].to_numpy(),
                owner,
                entry_counts[owner],
                entries["hot"].to_numpy(),
            )
        )
    )
    is_first_entry = np.diff(entries["idx"].to_numpy(), prepend=-1) != 0
    ids = entries["idx"].to_numpy()[is_first_entry]
    owner = np.cumsum(is_first_entry) - 1
    has_weight = entries["weight"].to_numpy() > 0
    names = "other", "other_is_far", "weight", "stars"
    other, other_is_far, weight, stars = (
        entries[name].to_numpy()[has_weight] for name in names
    )
    owner = owner[has_weight].astype(np.int32)
    hot_indices = np.flatnonzero(entries["hot"].to_numpy()[is_first_entry])
    direct_routes = (other[~other_is_far] % n_blocks).astype(np.int64) * len(
        ids
    ) + owner[~other_is_far]
    broadcast_routes = np.arange(n_blocks)[:, None] * len(ids) + hot_indices
    sent_to, sent = np.array(
        np.divmod(np.union1d(direct_routes, broadcast_routes), len(ids)), np.int32
    )
    others, other = np.unique(other, return_inverse=True)
    n_ratings = entries["n_ratings"].to_numpy()[is_first_entry]
    piece = _RatingPartition(
        entry_batches["piece"][0].as_py(),
        owner,
        ids,
        n_ratings,
        others,
        other,
        other_is_far,
        weight,
        stars,
        sent,
        sent_to,
    )
    packed = {
        name: [_to_bytes(getattr(piece, name).astype(dtype))]
        for name, dtype in _PACKED_DTYPES.items()
    }
    owners = to_list_array(owner, [len(owner)])
    return pa.table(
        {
            "kind": entry_batches["kind"][:1],
            "piece": entry_batches["piece"][:1],
            "owner": owners,
            **packed,
        }
    )


def _unpack_partition(
    packed_pieces: pa.Table | pa.RecordBatch, row: int
) -> _RatingPartition:
    arrays = {
        name: _from_bytes(packed_pieces[name][row], dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    return _RatingPartition(
        packed_pieces["piece"][row].as_py(),
        packed_pieces["owner"][row].values.to_numpy(),
        **arrays,
    )


def _to_bytes(values: np.ndarray) -> bytes:
    """Losslessly compress an array to bytes that Spark only has to copy.

    Bytes are grouped by significance first, which improves the compression ratio.
    """
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True)


def _from_bytes(packed: pa.BinaryScalar, dtype: str) -> np.ndarray:
    decompressed = pa.input_stream(packed.as_buffer(), "zstd").read()
    byte_planes = np.frombuffer(decompressed, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def _init_factors(ids: np.ndarray, rank: int) -> np.ndarray:
    """Generate random unit vectors that depend only on index and rank, using the SplitMix64 hash and Box-Muller."""
    bits = (
        ids.astype(np.uint64)[:, None] << 24 | np.arange(2 * rank, dtype=np.uint64)
    ) + (SEED << 56)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        bits = (bits ^ bits >> shift) * multiplier
    uniform = (((bits ^ bits >> 31) >> 12) + 0.5) / 2**52
    normal = np.sqrt(-2 * np.log(uniform[:, ::2])) * np.cos(
        2 * np.pi * uniform[:, 1::2]
    )
    return (normal / np.linalg.norm(normal, axis=1, keepdims=True)).astype(np.float32)


def _run_half_step(
    packed_pieces: pa.Table,
    incoming: pa.Table,
    run: Run,
    slot: int,
    n_blocks: int,
    output_topic: str | None,
    should_send: bool,
) -> pa.Table:
    """Solve one slot and return its outgoing messages.

    Business output factors pass through the users' half-step, so that both sides are emitted together.
    """
    messages = (
        incoming.filter(pc.equal(incoming["topic"], _BUSINESSES))
        .cast(_MESSAGE_ARROW_SCHEMA)
        .to_batches()
    )
    source_ids, source_vectors = _aggregate_messages(
        incoming, _VECTORS, "float32", run.rank
    )
    hot_ids, partial_equations = _aggregate_messages(
        incoming, _EQUATIONS, "float64", run.rank * (run.rank + 1)
    )
    for row in range(len(packed_pieces)):
        piece = _unpack_partition(packed_pieces, row)
        source_indices = np.searchsorted(source_ids, piece.others)[piece.other]
        in_piece = np.isin(hot_ids, piece.ids)
        vectors = _solve_partition(
            piece,
            run,
            source_vectors,
            source_indices,
            _find_indices(hot_ids[in_piece], piece.ids),
            partial_equations[in_piece],
        )
        if should_send:
            messages += _build_outgoing_messages(piece, vectors, slot, n_blocks)
        if output_topic:
            messages.append(
                _build_messages(
                    output_topic, piece, np.full(len(vectors), slot), piece.ids, vectors
                )
            )
    return pa.Table.from_batches(messages, _MESSAGE_ARROW_SCHEMA).cast(incoming.schema)


def _solve_partition(
    piece: _RatingPartition,
    run: Run,
    source_vectors: np.ndarray,
    source_indices: np.ndarray,
    hot_indices: np.ndarray,
    partial_equations: np.ndarray,
) -> np.ndarray:
    """Solve for the factor vectors of one partition.

    ``source_indices`` maps each entry to a row of ``source_vectors``, and ``hot_indices`` maps each row of
    ``partial_equations`` to an index in ``piece.ids``.
    """
    rank = run.rank
    entries = (source_vectors, source_indices, piece.weight, piece.stars)
    offsets = np.append(
        0, np.cumsum(np.bincount(piece.owner, minlength=len(piece.ids)))
    )
    penalties = max(run.regulariser, _MIN_REGULARISER) * piece.n_ratings
    n_sparse = np.flatnonzero(np.diff(offsets) >= rank).min(
        initial=hot_indices.min(initial=len(piece.ids))
    )
    vectors = [_solve_dual(offsets[: n_sparse + 1], penalties, *entries)]
    for start in range(n_sparse, len(piece.ids), _SYSTEMS_AT_ONCE):
        id_slice = slice(start, start + _SYSTEMS_AT_ONCE)
        systems = _build_normal_equations(offsets[start : id_slice.stop + 1], *entries)
        in_batch = (hot_indices >= start) & (hot_indices < id_slice.stop)
        systems[hot_indices[in_batch] - start] += partial_equations[in_batch].reshape(
            -1, rank, rank + 1
        )
        vectors.append(
            _solve_regularised(
                systems[:, :, :rank], penalties[id_slice], systems[:, :, rank:]
            )[:, :, 0]
        )
    return np.vstack(vectors, dtype=np.float32)


def _find_indices(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], wanted)]


def _solve_dual(
    offsets: np.ndarray,
    penalties: np.ndarray,
    vectors: np.ndarray,
    *entries: np.ndarray,
):
    """Solve the dual form for ids with fewer entries than factors, which are the majority in long-tailed data.

    Since (X'X + pI)^-1 X'y equals X'(XX' + pI)^-1 y, their systems need only one unknown per entry.
    """
    solutions = np.empty((len(offsets) - 1, vectors.shape[1]))
    for id_slice, batch_entries in _batch_entries_by_length(offsets, *entries):
        weighted_vectors, stars = _compute_weighted_terms(vectors, *batch_entries)
        dual_coefficients = _solve_regularised(
            weighted_vectors @ weighted_vectors.swapaxes(1, 2).copy(),
            penalties[id_slice],
            stars,
        )
        solutions[id_slice] = (dual_coefficients.swapaxes(1, 2) @ weighted_vectors)[
            :, 0
        ]
    return solutions


def _solve_regularised(
    matrices: np.ndarray, penalties: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Add the penalties to the diagonals in place, then solve the linear systems.

    With extremely large star values, a penalty can be lost to rounding. Singular systems fall back to the
    minimum-norm solution.
    """
    diagonal = np.arange(matrices.shape[1])
    matrices[:, diagonal, diagonal] += penalties[:, None]
    try:
        return np.linalg.solve(matrices, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(matrices, hermitian=True) @ rhs


def _build_normal_equations(
    offsets: np.ndarray, vectors: np.ndarray, *entries: np.ndarray
) -> np.ndarray:
    """Build the normal equations for each group of entries, with the right-hand side as the last column.

    Consecutive groups of equal length share one batched matrix multiplication.
    """
    rank = vectors.shape[1]
    systems = np.zeros((len(offsets) - 1, rank, rank + 1))
    for id_slice, batch_entries in _batch_entries_by_length(offsets, *entries):
        for start in range(0, batch_entries[0].shape[1], _ENTRIES_PER_BATCH):
            weighted_vectors, stars = _compute_weighted_terms(
                vectors,
                *(
                    values[:, start : start + _ENTRIES_PER_BATCH]
                    for values in batch_entries
                ),
            )
            systems[id_slice] += weighted_vectors.swapaxes(1, 2) @ np.concatenate(
                [weighted_vectors, stars], axis=2
            )
    return systems


def _batch_entries_by_length(
    offsets: np.ndarray, *entries: np.ndarray
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Batch consecutive entry groups of equal length. A long group forms its own batch.

    Yields each batch's slice of groups and its entry arrays, reshaped to (group, entry).
    """
    sizes = np.diff(offsets)
    for start, stop in pairwise(np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))):
        step = max(1, _ENTRIES_PER_BATCH // max(1, sizes[start]))
        for batch_start, batch_end in pairwise([*range(start, stop, step), stop]):
            entry_slice = slice(offsets[batch_start], offsets[batch_end])
            yield slice(batch_start, batch_end), [
                values[entry_slice].reshape(batch_end - batch_start, sizes[start])
                for values in entries
            ]


def _compute_weighted_terms(
    vectors: np.ndarray,
    source_indices: np.ndarray,
    weight: np.ndarray,
    stars: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries' vectors and stars, scaled for weighted least squares."""
    scale = np.sqrt(weight)[..., None]
    weighted_vectors = vectors.take(source_indices, axis=0).astype(np.float64)
    weighted_vectors *= scale
    return weighted_vectors, stars[..., None] / scale


def _build_outgoing_messages(
    piece: _RatingPartition, vectors: np.ndarray, slot: int, n_blocks: int
) -> list[pa.RecordBatch]:
    first_slot = slot - slot % n_blocks
    messages = [
        _build_messages(
            _VECTORS,
            piece,
            first_slot + piece.sent_to,
            piece.ids[piece.sent],
            vectors[piece.sent],
        )
    ]
    if len(hot_entry_indices := np.flatnonzero(piece.other_is_far)):
        other_ids = piece.others[piece.other]
        hot_entry_indices = hot_entry_indices[
            np.lexsort(
                (other_ids[hot_entry_indices], other_ids[hot_entry_indices] % n_blocks)
            )
        ]
        offsets = np.flatnonzero(
            np.diff(other_ids[hot_entry_indices], prepend=-1, append=-1)
        )
        hot_ids = other_ids[hot_entry_indices[offsets[:-1]]]
        partial_equations = _build_normal_equations(
            offsets,
            vectors,
            piece.owner[hot_entry_indices],
            piece.weight[hot_entry_indices],
            piece.stars[hot_entry_indices],
        )
        messages.append(
            _build_messages(
                _EQUATIONS,
                piece,
                first_slot + hot_ids % n_blocks,
                hot_ids,
                partial_equations,
            )
        )
    return messages


def _build_messages(
    topic: str,
    sender: _RatingPartition,
    slots: np.ndarray,
    ids: np.ndarray,
    payload: np.ndarray,
) -> pa.RecordBatch:
    """Build one message per destination slot. The inputs must be sorted by slot."""
    slot_slices = [
        slice(*bounds)
        for bounds in pairwise(np.flatnonzero(np.diff(slots, prepend=-1, append=-1)))
    ]
    headers = (
        [slots[slot_slice.start] for slot_slice in slot_slices],
        [topic] * len(slot_slices),
        [sender.piece] * len(slot_slices),
    )
    bodies = (
        [_to_bytes(values[slot_slice]) for slot_slice in slot_slices]
        for values in (ids, payload)
    )
    return pa.record_batch([*headers, *bodies], schema=_MESSAGE_ARROW_SCHEMA)


def _aggregate_messages(
    messages: pa.Table, topic: str, dtype: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a topic's distinct ids in ascending order and each id's payload sum, accumulated in sender order."""
    topics = messages["topic"].to_pylist()
    topic_rows = [
        row
        for row in pc.sort_indices(messages["piece"]).to_pylist()
        if topics[row] == topic
    ]
    ids_per_message = [_from_bytes(messages["ids"][row], "int32") for row in topic_rows]
    all_ids = np.sort(np.concatenate([np.empty(0, np.int32), *ids_per_message]))
    unique_ids = all_ids[np.diff(all_ids, prepend=np.int32(-1)) != 0]
    sums = np.zeros((len(unique_ids), width), dtype)
    for row, ids in zip(topic_rows, ids_per_message, strict=True):
        indices = np.searchsorted(unique_ids, ids)
        payload = _from_bytes(messages["payload"][row], dtype).reshape(-1, width)
        sums[indices] = (
            payload if len(unique_ids) == len(all_ids) else sums[indices] + payload
        )
    return unique_ids, sums


def _assemble_factors(messages: DataFrame, n_runs: int) -> DataFrame:
    def decode_single_run(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _concat_vectors(batch, [row])
            for batch in batches
            for row in range(len(batch))
        )

    def concat_runs(piece: pa.Table) -> pa.Table:
        return pa.table(
            _concat_vectors(piece, pc.sort_indices(piece["slot"]).to_pylist())
        )

    if n_runs == 1:
        return messages.mapInArrow(decode_single_run, _FACTORS_SCHEMA)
    return messages.groupBy("topic", "piece").applyInArrow(concat_runs, _FACTORS_SCHEMA)


def _concat_vectors(
    messages: pa.Table | pa.RecordBatch, rows: Sequence[int]
) -> pa.RecordBatch:
    """Concatenate each id's vectors from the given message rows, which must all come from the same partition."""
    ids = _from_bytes(messages["ids"][rows[0]], "int32")
    vectors = np.hstack(
        [
            _from_bytes(messages["payload"][row], "float32").reshape(len(ids), -1)
            for row in rows
        ]
    )
    factors = to_list_array(vectors.ravel(), np.full(len(ids), vectors.shape[1]))
    return pa.record_batch(
        {
            "kind": pa.repeat(messages["topic"][rows[0]], len(ids)),
            "idx": ids,
            "factors": factors,
        }
    )
