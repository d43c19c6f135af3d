"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text on its own produces the same two tokens. Each prefix of a pre-tokenized piece therefore has a unique last
token, the suffix that is compatible with the last token of the remaining prefix. An Aho-Corasick automaton finds the
candidate suffix tokens of each prefix, and backtracking from the end of the piece recovers the token ids.

Ids are packed as little-endian unsigned 32-bit integers, matching the training shard format.
"""

import math
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import text_udf, sanitize_text
from venuelens.llm.vocabulary import (
    BYTE_SYMBOLS,
    PieceCache,
    PreTokenizer,
    Vocabulary,
    to_byte_symbols,
)
from venuelens.operators.matrices import to_list_array
from venuelens.session import register_module_by_value

register_module_by_value(__name__)

_ID_BYTES = 4
_PAIR_CACHE_SIZE = 1 << 17


def round_trip(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode each document without a shuffle, returning doc_id, n_tokens, token_ids (packed) and decoded.

    Each input row produces one output row, including duplicates and rows with null ids. Null text is treated as empty
    and has no tokens. Text is never truncated, other columns are ignored, and empty input produces empty output.
    """

    def make_processor():
        encoder = _make_encoder(vocabulary)
        decoder = _make_decoder(vocabulary)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["token_ids", "decoded"]
        )

    result = text_udf(make_processor, "struct<token_ids binary, decoded string>")(
        sanitize_text(text_col)
    )
    encoded_df = docs_df.select(F.col(id_col).alias("doc_id"), result.alias("both"))
    return encoded_df.select(
        "doc_id",
        (F.length("both.token_ids") / _ID_BYTES).cast("long").alias("n_tokens"),
        "both.*",
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as packed token ids. Special tokens in the text map to their ids; none are added automatically."""
    return text_udf(lambda: _make_encoder(vocabulary), "binary")(sanitize_text(text))


def decode(packed_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to text, keeping special tokens.

    Null input decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return text_udf(lambda: _make_decoder(vocabulary), "string")(packed_ids)


def unpack_token_ids(packed_ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null input returns an empty array."""

    def unpack_batch(values: pa.Array) -> pa.Array:
        ids, lengths = _unpack(values)
        return to_list_array(ids.astype(np.int32), lengths)

    return text_udf(lambda: unpack_batch, "array<int>")(packed_ids)


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    pre_tokenizer = PreTokenizer(vocabulary)
    special_tokens = {
        token: _pack([token_id]) for token, token_id in vocabulary.special.items()
    }
    encode_piece = PieceCache(
        PrefixEncoder(vocabulary).encode, special_tokens
    ).__getitem__

    def encode_text(text: str) -> bytes:
        return b"".join(
            [
                b"".join(map(encode_piece, pieces))
                for pieces in pre_tokenizer.stretches(text)
            ]
        )

    return lambda texts: pa.array(
        [encode_text(text) for text in texts.to_pylist()], pa.binary()
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*vocabulary.token_bytes(), b""], pa.binary())

    def decode_batch(values: pa.Array) -> pa.Array:
        ids, lengths = _unpack(values)
        joined = pc.binary_join(
            to_list_array(
                token_bytes.take(np.minimum(ids, len(token_bytes) - 1)), lengths
            ),
            b"",
        )
        return pa.array(
            [value.decode(errors="replace") for value in joined.to_pylist()],
            pa.string(),
        )

    return decode_batch


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.fill_null(b"")
    lengths, remainders = np.divmod(pc.binary_length(values).to_numpy(), _ID_BYTES)
    if remainders.any():
        raise ValueError(f"packed ids take {_ID_BYTES} bytes each")
    return np.frombuffer(b"".join(values.to_pylist()), "<u4"), lengths


class PrefixEncoder:
    """BPE encoder for one pre-tokenized piece at a time. The vocabulary's merges must be in training order."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._merge_rank = {
            (ids[left], ids[right]): rank
            for rank, (left, right) in enumerate(vocabulary.merges)
        }
        # Maps each token that encodes to itself to the merge that produces it: (rank, left id, right id).
        self._origin = {ids[symbol]: (-1, None, None) for symbol in BYTE_SYMBOLS}
        known_tokens = set(BYTE_SYMBOLS)
        for rank, (left, right) in enumerate(vocabulary.merges):
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} comes before one that it needs"
                )
            known_tokens.add(left + right)
            pair = ids[left], ids[right]
            if (
                pair[0] in self._origin
                and pair[1] in self._origin
                and self._stay_apart(*pair, rank)
            ):
                self._origin.setdefault(ids[left + right], (rank, *pair))
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in ids.items():
            if token_id in self._origin:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> bytes:
        last_tokens = []
        for end, match in self._suffixes.iter(to_byte_symbols(piece)):
            if end == len(last_tokens):
                token_id, length = match
                if length > end or self._compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens.append(match)
        ids, end = [], len(last_tokens) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return _pack(ids[::-1])

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse rank order. At each step, the pair at the boundary must not have a
        merge that takes priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False
