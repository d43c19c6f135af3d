"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Each chunk reports the start offsets of the pre-tokenized pieces in its two overlaps, and the token count before each
offset. Adjacent chunks are spliced at an offset that both report. That boundary is *stable*, meaning it also occurs
when the whole text is encoded:

- The left chunk is correct from its own splice point onward, except where the split pattern or a special token could
  look past the end of the chunk. Offsets within that margin are not reported.
- The split pattern has no lookbehind and merges never cross pieces, so the right chunk is correct from any true
  boundary onward.

If an overlap has no common offset, for example inside a very long word, the document is retried with wider overlaps.
"""

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.batches import text_udf, sanitize_text
from venuelens.llm.rows import replicate_rows
from venuelens.llm.vocabulary import (
    PieceCache,
    PreTokenizer,
    Vocabulary,
    to_byte_symbols,
)
from venuelens.operators.joins import broadcast_if_small
from venuelens.session import checkpointed, register_module_by_value, get_task_count

register_module_by_value(__name__)

_OVERLAP_GROWTH_FACTOR = 16
# The pattern looks ahead two characters past a piece, and a chunk may end inside a third.
_LOOKAHEAD_BYTES = 12
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 1 << 16,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and n_chunks for each text. Chunk and overlap sizes never affect token counts.

    Texts that fit in one chunk are counted in their input partitions. Only the chunks of longer texts are shuffled.

    There is one output row per input row, including duplicates and null ids. Null text is treated as empty. A special
    token in the text counts as one token. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("overlap_bytes must be positive and at most chunk_bytes")
    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    fits_one_chunk = F.col("n_bytes") <= chunk_bytes + overlap_bytes
    n_tokens = text_udf(lambda: _TokenCounter(vocabulary).totals, "long")("text").alias(
        "n_tokens"
    )
    counts = [
        texts.filter(fits_one_chunk).select(
            "doc_id", "n_bytes", n_tokens, F.lit(1).cast("long").alias("n_chunks")
        )
    ]

    pending = large_docs = texts.filter(~fits_one_chunk).withColumn(
        "doc", F.struct("doc_id", "n_bytes", F.xxhash64("text"))
    )
    while True:
        merged = checkpointed(
            _merge_chunk_counts(
                _encode_chunks(pending, vocabulary, chunk_bytes, overlap_bytes)
            )
        )
        aligned = replicate_rows(merged.filter("aligned"), "copies")
        counts.append(
            aligned.select("doc.doc_id", "doc.n_bytes", "n_tokens", "n_chunks")
        )
        failed = merged.filter("not aligned").select("doc")
        if not (n_failed := failed.count()):
            return reduce(DataFrame.union, counts)
        pending = large_docs.join(
            broadcast_if_small(failed, n_failed), "doc", "left_semi"
        )
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
        chunk_bytes = max(chunk_bytes, 4 * overlap_bytes)


def _encode_chunks(
    docs: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Encode overlapping chunks and return one row per document and chunk, with duplicates counted in copies."""
    last_chunk = F.greatest(F.ceil((F.col("n_bytes") - overlap) / stride) - 1, F.lit(0))
    numbered = docs.select(
        "doc",
        F.col("text").cast("binary").alias("bytes"),
        F.sequence(F.lit(0), last_chunk).alias("all"),
    )
    numbered = numbered.select("doc", "bytes", F.explode("all").alias("chunk"))
    size = F.least(F.lit(stride + overlap), "doc.n_bytes").cast("int")
    chunks = numbered.withColumn(
        "bytes", F.substring("bytes", (F.col("chunk") * stride + 1).cast("int"), size)
    )
    repartitioned = chunks.repartition(get_task_count(docs.sparkSession))
    encoded = repartitioned.select(
        "doc",
        "chunk",
        _chunk_boundaries_udf(vocabulary, stride, overlap)(F.col("bytes")).alias(
            "seams"
        ),
    )
    return encoded.groupBy("doc", "chunk", "seams").agg(F.count("*").alias("copies"))


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum token counts per document without double-counting overlaps. Each window partition is small and has no text."""
    next_head = F.lead("seams.head").over(Window.partitionBy("doc").orderBy("chunk"))
    paired = chunks.select("doc", "copies", "seams.*", next_head.alias("next_head"))
    paired = paired.withColumn(
        "splice", F.array_min(F.array_intersect("tail.offset", "next_head.offset"))
    )

    def tokens_before(overlap_column: str) -> Column:
        return F.try_element_at(F.map_from_entries(overlap_column), "splice")

    net_tokens = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(
        tokens_before("tail") - tokens_before("next_head")
    )
    return paired.groupBy("doc", "copies").agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(net_tokens.isNotNull()).alias("aligned"),
    )


def _chunk_boundaries_udf(
    vocabulary: Vocabulary, stride: int, overlap: int
) -> Callable[[Column], Column]:
    margin = _LOOKAHEAD_BYTES + max(
        (len(token.encode()) for token in vocabulary.special), default=0
    )
    boundaries_type = pa.list_(pa.struct({"offset": pa.int64(), "tokens": pa.int64()}))
    result_type = pa.struct(
        {"n_tokens": pa.int64(), "head": boundaries_type, "tail": boundaries_type}
    )

    def create_batch_encoder():
        counter = _TokenCounter(vocabulary)

        def encode_chunk(chunk: bytes) -> tuple:
            offsets, tokens = counter.boundaries(chunk)

            def get_overlap_boundaries(start: int) -> list[tuple[int, int]]:
                in_overlap = (offsets >= start) & (offsets < start + overlap - margin)
                return list(
                    zip(
                        (offsets[in_overlap] - start).tolist(),
                        tokens[in_overlap].tolist(),
                        strict=True,
                    )
                )

            return (
                int(tokens[-1]),
                get_overlap_boundaries(0),
                get_overlap_boundaries(stride),
            )

        return lambda chunks: pa.array(
            [encode_chunk(chunk) for chunk in chunks.to_pylist()], result_type
        )

    boundaries_ddl = "array<struct<offset long, tokens long>>"
    return text_udf(
        create_batch_encoder,
        f"struct<n_tokens long, head {boundaries_ddl}, tail {boundaries_ddl}>",
    )


class _TokenCounter:
    """Counts the tokens in pre-tokenized pieces using the tokenizers library."""

    def __init__(self, vocabulary: Vocabulary):
        model = tokenizers.models.BPE(
            vocabulary.ids, vocabulary.merges, cache_capacity=0
        )
        counts = PieceCache(
            lambda piece: len(model.tokenize(to_byte_symbols(piece))),
            dict.fromkeys(vocabulary.special, 1),
        )
        self._count = counts.__getitem__
        self._stretches = PreTokenizer(vocabulary).stretches

    def totals(self, texts: pa.Array) -> pa.Array:
        pieces_per_text = (
            chain.from_iterable(self._stretches(text)) for text in texts.to_pylist()
        )
        return pa.array(
            [sum(map(self._count, pieces)) for pieces in pieces_per_text], pa.int64()
        )

    def boundaries(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and cumulative token count at each piece boundary, skipping partial UTF-8 characters."""
        trimmed = chunk.lstrip(_CONTINUATION_BYTES)
        pieces = list(
            chain.from_iterable(self._stretches(trimmed.decode(errors="ignore")))
        )
        offsets = np.cumsum(
            [len(chunk) - len(trimmed), *map(len, map(str.encode, pieces))]
        )
        return offsets, np.cumsum([0, *map(self._count, pieces)])
