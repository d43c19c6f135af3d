"""Loading and pre-tokenization for byte-level BPE vocabularies in the JSON format of the tokenizers library.

A piece (pre-token) is a word, a number, a run of punctuation or whitespace, or a special token. Merges never cross
piece boundaries.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tokenizers

from venuelens.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"

_FIRST_ASTRAL_CODE_POINT = 0x10000
# Unicode has no letters, numbers or whitespace beyond its first four planes.
_SCRIPT_CODE_POINT_LIMIT = 0x40000
_STRETCH_CHARACTERS = 1 << 20
_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


def _build_byte_symbols() -> list[str]:
    """Build the byte-to-character table. Visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


BYTE_SYMBOLS = _build_byte_symbols()


def to_byte_symbols(piece: str) -> str:
    """Convert a piece to its vocabulary representation, with one character per UTF-8 byte."""
    return piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class Vocabulary(NamedTuple):
    """Token ids, merges in priority order, special tokens, and code point ranges of letters, numbers and whitespace."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    classes: tuple[list[tuple[int, int]], ...]

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id. Unused ids map to empty bytes."""
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        regular_tokens = {
            self.ids[token]: token.translate(symbol_to_byte)
            for token in self.ids.keys() - self.special.keys()
        }
        bytes_by_id = {
            token_id: token.encode("latin-1")
            for token_id, token in regular_tokens.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local tokenizer file, by default ``DEFAULT_FILE`` in the TOKENIZER_DIR directory.

    The vocabulary is serialized with the tasks, so executors do not need the file. Raises ValueError for anything
    other than a plain byte-level BPE tokenizer.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    settings = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_bpe(settings):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model = settings["model"]
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    special_tokens = {
        token["content"]: token["id"] for token in settings["added_tokens"]
    }
    return Vocabulary(model["vocab"], merges, special_tokens, _character_classes())


def _is_plain_byte_bpe(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), settings["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in settings["added_tokens"]
        )
        and all(symbol in model["vocab"] for symbol in BYTE_SYMBOLS)
    )


@cache
def _character_classes() -> tuple[list[tuple[int, int]], ...]:
    """Return the code point ranges of letters, numbers and whitespace.

    They come from the tokenizers library because its Unicode version differs from Python's.
    """
    characters = "".join(
        chr(code_point)
        for code_point in range(_SCRIPT_CODE_POINT_LIMIT)
        if not 0xD800 <= code_point <= 0xDFFF
    )

    def find_ranges(exclude_pattern: str) -> list[tuple[int, int]]:
        members = tokenizers.normalizers.Replace(
            tokenizers.Regex(exclude_pattern), ""
        ).normalize_str(characters)
        code_points = np.frombuffer(members.encode("utf-32-le"), "<u4")
        return [
            (int(run[0]), int(run[-1]))
            for run in np.split(
                code_points, np.flatnonzero(np.diff(code_points) > 1) + 1
            )
        ]

    return find_ranges(r"\P{L}+"), find_ranges(r"\P{N}+"), find_ranges(r"\S+")


class PreTokenizer:
    """Splits text into pieces. Splitting after a boundary never depends on the text before it."""

    def __init__(self, vocabulary: Vocabulary):
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Character classes within the Basic Multilingual Plane compile to bitmaps and match several times faster.
        self._basic = _compile_piece_pattern(vocabulary, _FIRST_ASTRAL_CODE_POINT)
        self._full = _compile_piece_pattern(vocabulary, _SCRIPT_CODE_POINT_LIMIT)
        self._sure_cut = re.compile(r"(?<=\S) |\Z")

    def stretches(self, text: str) -> Iterator[list[str]]:
        """Yield all pieces of a text in order, in chunks of up to roughly a million characters."""
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield [part]
                continue
            pattern = (
                self._basic
                if len(part.encode("utf-16-le")) == 2 * len(part)
                else self._full
            )
            start = 0
            while start < len(part):
                end = self._sure_cut.search(part, start + _STRETCH_CHARACTERS).start()
                yield pattern.findall(part, start, end)
                start = end


def _compile_piece_pattern(vocabulary: Vocabulary, code_point_limit: int) -> re.Pattern:
    letter, number, space = (
        "".join(
            rf"\U{low:08x}-\U{min(high, code_point_limit - 1):08x}"
            for low, high in ranges
            if low < code_point_limit
        )
        for ranges in vocabulary.classes
    )
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


class PieceCache(dict):
    """Memoizes a function for short pieces and resets when full. ``pinned`` entries are never computed or evicted."""

    def __init__(self, function: Callable[[str], object], pinned: dict):
        super().__init__(pinned)
        self._function = function
        self._fixed = pinned

    def __missing__(self, piece: str) -> object:
        value = self._function(piece)
        if len(self) >= _CACHED_PIECES:
            self.clear()
            self.update(self._fixed)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = value
        return value
