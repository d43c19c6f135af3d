"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), implemented in pure Spark SQL.

Each run of ``span`` words is fingerprinted by its minimum-hash k-gram. The selection depends only on the run, so a
document and a benchmark item that share a run also share its fingerprint, and adjacent runs usually select the same
k-gram. The fingerprint is the join key. Each hit is then expanded into the candidate windows around it, which are
compared word for word, so there are no missed matches and no false positives from hash collisions.

The corpus is scanned once. If the benchmark is small enough to broadcast, only one small row per document is shuffled.
"""

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import sanitize_text
from venuelens.llm.rows import (
    to_keyed_rows,
    replicate_rows,
    flag_bloom_matches,
    anti_join_keys,
)
from venuelens.session import checkpointed

WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# A mark is a k-gram's hash with its position packed into the low bits, so the minimum mark gives both values.
_POSITION_MASK = (1 << 31) - 1
_BLOCK_WORDS = 1024
_BROADCAST_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 128


class _WinnowingScheme(NamedTuple):
    """SQL expression builder for winnowing windows of ``span`` to ``longest`` words by their first ``span`` words."""

    span: int
    longest: int

    @property
    def gram(self) -> int:
        return min(self.span // 2 + 1, 5)

    @property
    def reach(self) -> int:
        """Maximum offset of the selected k-gram from the start of its run."""
        return self.span - self.gram

    def mark(self, hashes: list[str], position: str) -> str:
        """Return SQL for the mark (packed hash and position) of the k-gram starting at the first word hash."""
        return f"((xxhash64({', '.join(hashes[: self.gram])}) & {~_POSITION_MASK}L) | {position})"

    def fingerprint(self, mark: str) -> str:
        return f"(({mark} & {~_POSITION_MASK}L) | {self.span})"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Find the benchmark windows in each document and return doc_id, n_words, n_hit, spans and items.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Text is
    tokenized with ``WORD_PATTERN`` after lowercasing A-Z. spans holds the zero-based [start, end) ranges of matched
    words. items holds the distinct ids of the matched items as sorted strings.

    Each input row produces one output row, including duplicates and rows with a null id. Null text has no words. Items
    with a null id still match but are omitted from items. Other columns are ignored. Either input may be empty.
    """
    windows = checkpointed(
        _build_benchmark_windows(benchmark, item_id, item_text, window_words)
    )
    row_bytes = (
        F.octet_length(F.concat_ws(" ", "window", "items"))
        + 16 * F.size("items")
        + _ROW_OVERHEAD_BYTES
    )
    bytes_by_length = dict(windows.groupBy("length").agg(F.sum(row_bytes)).collect())
    schemes = _select_schemes(sorted(bytes_by_length) or [window_words])
    fingerprint_index = _build_fingerprint_index(windows, schemes)

    fingerprints = _fingerprint_documents(
        docs.select(
            F.col(id_column).alias("doc_id"), sanitize_text(text).alias("text")
        ),
        schemes,
    )
    if sum(bytes_by_length.values()) <= _BROADCAST_BYTES:
        fingerprint_index = F.broadcast(fingerprint_index)
        windows = F.broadcast(windows)
    else:
        fingerprints = (
            flag_bloom_matches(fingerprints, fingerprint_index, "fingerprint")
            .filter("first OR suspect")
            .drop("suspect")
        )
    # Always keep each document's first row to avoid a second corpus scan for unmatched documents.
    hits = fingerprints.join(fingerprint_index, "fingerprint", "left").filter(
        "first OR shapes IS NOT NULL"
    )
    window_sql = "concat_ws(' ', slice(context, lead - shape.lead + 1, shape.length))"
    candidates = hits.select(
        "*", F.posexplode_outer("shapes").alias("number", "shape")
    ).selectExpr(
        "doc",
        "first AND zeroifnull(number) = 0 AS first",
        "origin + lead - shape.lead AS start",
        "shape.length",
        # Rows without a window get a salted join key that never matches. Null keys would skew a single partition.
        f"if(shape.lead <= lead, {window_sql}, concat('#', doc.hash)) AS window",
    )
    return _aggregate_by_document(
        candidates.join(windows, ["window", "length"], "left")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop rows that ``find_overlaps`` matches with these options. Other rows, including duplicates, are unchanged."""
    keyed_rows = to_keyed_rows(docs, id_column, text)
    overlaps = find_overlaps(keyed_rows, benchmark, "key", "text", **options)
    contaminated_keys = checkpointed(
        overlaps.filter("n_hit > 0").select(F.col("doc_id").alias("key")).distinct()
    )
    return anti_join_keys(
        keyed_rows, contaminated_keys, contaminated_keys.count()
    ).select("row.*")


def _tokenize_words(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _word_lookups_sql(position: str, offsets: range) -> list[str]:
    return [f"get(words, {position} + {offset})" for offset in offsets]


def _least_sql(values: list[str]) -> str:
    return f"least({', '.join(values)}, NULL)"


def _build_benchmark_windows(
    benchmark: DataFrame, item_id: str, text: str, window_words: int
) -> DataFrame:
    """Return each distinct window with its length in words and the ids of the items that contain it."""
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"),
        _tokenize_words(sanitize_text(text)).alias("words"),
    )
    window_sql = (
        f"concat_ws(' ', {', '.join(_word_lookups_sql('i', range(window_words)))})"
    )
    windows = items.filter("size(words) > 0").selectExpr(
        "item",
        f"least(size(words), {window_words}) AS length",
        f"transform(sequence(0, greatest(size(words) - {window_words}, 0)), i -> {window_sql}) AS windows",
    )
    windows = windows.select(
        "item", "length", F.explode_outer("windows").alias("window")
    )
    return windows.groupBy("window", "length").agg(F.collect_set("item").alias("items"))


def _select_schemes(lengths: list[int]) -> list[_WinnowingScheme]:
    """Select one scheme per group of window lengths within a factor of two. Short items need denser fingerprints."""
    schemes = []
    for length in lengths:
        span = (
            schemes.pop().span if schemes and length < 2 * schemes[-1].span else length
        )
        schemes.append(_WinnowingScheme(span, length))
    return schemes


def _build_fingerprint_index(
    windows: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Map each benchmark fingerprint to its small set of window shapes (k-gram offset, window length)."""

    def fingerprint_windows(scheme: _WinnowingScheme) -> DataFrame:
        scheme_windows = windows.filter(F.col("length").between(*scheme)).select(
            "length", F.split("window", " ").alias("words")
        )
        hashes = [
            f"xxhash64({word})" for word in _word_lookups_sql("0", range(scheme.span))
        ]
        marks = [
            scheme.mark(hashes[position:], str(position))
            for position in range(scheme.reach + 1)
        ]
        return scheme_windows.selectExpr(
            "length", f"{_least_sql(marks)} AS mark"
        ).selectExpr(
            f"{scheme.fingerprint('mark')} AS fingerprint",
            f"struct(int(mark & {_POSITION_MASK}) AS lead, length) AS shape",
        )

    fingerprints = reduce(DataFrame.union, map(fingerprint_windows, schemes))
    return fingerprints.groupBy("fingerprint").agg(
        F.collect_set("shape").alias("shapes")
    )


def _fingerprint_documents(
    docs: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return one row per document fingerprint, with at least one row per document.

    ``origin`` is the start of the first run that selects the fingerprint, ``context`` holds the words from that
    position, and ``lead`` is the offset of the k-gram within ``context``.
    """
    max_length = schemes[-1].longest
    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        _tokenize_words("text").alias("words"),
    )
    # Array lambdas are interpreted, so explode each block of words into one row per position to use Spark's codegen.
    blocks = tokenized.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - 1, 0), {_BLOCK_WORDS})) AS block",
    )
    blocks = blocks.selectExpr(
        "struct(doc_id, hash, bigint(size(words)) AS n_words) AS doc",
        "block",
        f"slice(words, block + 1, {_BLOCK_WORDS + max_length}) AS words",
    )
    runs = blocks.selectExpr(
        "*", f"explode(sequence(0, least(size(words), {_BLOCK_WORDS - 1}))) AS i"
    )

    # Start the hashes and marks one word early to compare against the previous run's minimum.
    hashes = {
        f"hash{n}": F.expr(f"xxhash64({word})")
        for n, word in enumerate(_word_lookups_sql("i", range(-1, max_length)))
    }
    marks, fingerprint_fields = {}, []
    for scheme in schemes:
        gram_offsets = range(scheme.reach + 2)
        scheme_marks = {
            f"mark{scheme.span}_{n}": scheme.mark(list(hashes)[n:], f"(i + {n - 1})")
            for n in gram_offsets
        }
        marks |= {name: F.expr(sql) for name, sql in scheme_marks.items()}
        previous = _least_sql(list(scheme_marks)[:-1])
        selected = _least_sql(list(scheme_marks)[1:])
        is_new = (
            f"i + {scheme.span} <= size(words) AND (i = 0 OR {selected} != {previous})"
        )
        fingerprint_fields.append(
            f"if({is_new}, {scheme.fingerprint(selected)}, NULL) AS fingerprint, {selected} AS mark"
        )
    structs_sql = ", ".join(f"struct({fields})" for fields in fingerprint_fields)
    selected = (
        runs.withColumns(hashes)
        .withColumns(marks)
        .selectExpr(*runs.columns, f"posexplode(array({structs_sql}))")
    )
    return selected.filter(
        "col.fingerprint IS NOT NULL OR block + i + pos = 0"
    ).selectExpr(
        "doc",
        "block + i + pos = 0 AS first",
        "col.fingerprint",
        "block + i AS origin",
        f"int(col.mark & {_POSITION_MASK}) - i AS lead",
        f"slice(words, i + 1, {schemes[-1].reach + max_length}) AS context",
    )


def _aggregate_by_document(candidates: DataFrame) -> DataFrame:
    doc_matches = candidates.groupBy("doc").agg(
        F.count_if("first").alias("copies"),
        F.collect_set(F.when(F.isnotnull("items"), F.struct("start", "length"))).alias(
            "windows"
        ),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    positions_sql = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    starts_sql = "filter(hit, (position, i) -> NOT get(hit, i - 1) <=> position - 1)"
    ends_sql = "filter(hit, (position, i) -> NOT get(hit, i + 1) <=> position + 1)"
    summary = doc_matches.withColumn(
        "hit", F.expr(f"sort_array(array_distinct({positions_sql}))")
    ).selectExpr(
        "doc.doc_id",
        "doc.n_words",
        "bigint(size(hit)) AS n_hit",
        f"zip_with({starts_sql}, {ends_sql}, (low, high) -> struct(low AS start, high + 1 AS end)) AS spans",
        "items",
        "copies",
    )
    return replicate_rows(summary, "copies").drop("copy")
