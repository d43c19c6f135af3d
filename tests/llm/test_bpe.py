import hashlib
import random
import struct
from collections import Counter
from itertools import chain

import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    tokenizer_path,
    with_edge_case_ids,
)
from venuelens.llm import bpe, queries
from venuelens.llm import vocabulary as vocabularies
from venuelens.llm.vocabulary import (
    BYTE_SYMBOLS,
    PieceCache,
    PreTokenizer,
    Vocabulary,
    load_vocabulary,
    to_byte_symbols,
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def encode(vocabulary):
    pre_tokenizer = PreTokenizer(vocabulary)
    encoder = bpe.PrefixEncoder(vocabulary)
    return lambda text: b"".join(
        map(encoder.encode, chain.from_iterable(pre_tokenizer.stretches(text)))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(strategies.text() | strategies.text(" \n'stedlra=-.01é"))
def test_encoding_matches_reference_for_arbitrary_text(encode, library, text):
    assert encode(text) == pack_token_ids(library.encode(text).ids)


def test_encoding_matches_reference_for_all_tokens_and_repeats(
    encode, vocabulary, library
):
    tokens = [
        token_bytes.decode(errors="ignore")
        for token_bytes in vocabulary.token_bytes()[:-1]
    ]
    text = "\n".join([*tokens, *(token.strip() * 3 for token in tokens[:5000])])
    assert encode(text) == pack_token_ids(library.encode(text).ids)


def test_pre_tokenizer_matches_reference_across_unicode(vocabulary, library):
    code_points = chain(
        range(0xD800), range(0xE000, 0x34000), range(0x34000, 0x110000, 97)
    )
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points
    )
    pieces = [
        to_byte_symbols(piece)
        for chunk in PreTokenizer(vocabulary).stretches(text)
        for piece in chunk
    ]
    assert pieces == [
        piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_chunking_does_not_change_pre_tokenization(vocabulary, monkeypatch):
    text = "one  two \n three's   \x1c four " * 20
    [expected] = PreTokenizer(vocabulary).stretches(text)
    monkeypatch.setattr(vocabularies, "_STRETCH_CHARACTERS", 7)
    chunks = list(PreTokenizer(vocabulary).stretches(text))
    assert len(chunks) > 20 and list(chain.from_iterable(chunks)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {
        token: index for index, token in enumerate([*tokens[:1:-1], *BYTE_SYMBOLS])
    }
    encoder = bpe.PrefixEncoder(Vocabulary(token_to_id, merges, {}, ()))
    reference = tokenizers.models.BPE(token_to_id, merges)
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert encoder.encode(word) == pack_token_ids(
            [token.id for token in reference.tokenize(word)]
        )


def test_cache_eviction_preserves_special_tokens(monkeypatch):
    monkeypatch.setattr(vocabularies, "_CACHED_PIECES", 3)
    cache = PieceCache(len, {"<end>": -1})
    assert [cache["x" * size] for size in range(10)] == list(range(10))
    assert len(cache) <= 3 and cache["<end>"] == -1


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_round_trip_handles_edge_cases_and_long_texts(spark, vocabulary, library):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, generate_text(60_000, 1), "ab" * 50_000, " " * 50_000, "end"]
    )
    expected = Counter(
        (
            doc_id,
            len(ids := library.encode(text or "").ids),
            pack_token_ids(ids),
            text or "",
        )
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(bpe.round_trip(table(spark, rows), vocabulary)) == expected
    )
    assert bpe.round_trip(table(spark, []), vocabulary).collect() == []


def test_decoding_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [],
        [50256],
        [60_000, 64],
        *([rng.randrange(300) for _ in range(20)] for _ in range(50)),
    ]
    df = table(
        spark, [(None,), *((pack_token_ids(ids),) for ids in id_lists)], "ids binary"
    )
    actual = df.select(
        bpe.unpack_token_ids("ids"), bpe.decode("ids", vocabulary)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (ids, library.decode(ids, False)) for ids in [[], *id_lists]
    )


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary):
    # Intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert malformed_df.select(
        bpe.decode(bpe.encode("text", vocabulary), vocabulary)
    ).first() == ("a\ufffdb",)


def test_encoding_digests_query_matches_reference(spark, small, library):
    expected = Counter()
    for row in pq.read_table(f"{small}/documents.parquet").to_pylist():
        ids = library.encode(row["text"]).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), library.decode(ids, False).encode())
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert collect_row_counts(queries.encoding_digests(spark, small)) == expected
