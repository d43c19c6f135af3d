"""Test data and helpers for the corpus operators. All texts are synthetic."""

import os
import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.vocabulary import DEFAULT_FILE
from venuelens.sources.literals import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "It's we'll THEY'RE 'd ''s 1984 3.14",
    "spaces   before\n\n and after \n",
    "nul\x00byte and\x1cseparators\x85here\xa0too\u2028",
    "Ünïcode ÉÉ ß İ ΑΣ.Α 日本語のテキスト ½ ² 😀👩\u200d👩\u200d👧 𝐀𝐁𝟏 \U00010ffd \u088f\ua7cea",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext| <|end",
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row found fingerprint component_id shard slot size copies copy n_tokens n_bytes token_ids words items doc host"
    " path rule verdict id vector score rank part perspective messages lang_pred rn affix n first"
).split()


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, rows: list[tuple], schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_literal_df(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    ).repartition(3)


def with_edge_case_ids(texts: list[str | None]) -> list[tuple]:
    """Assign sequential ids to the texts, then append a duplicate row, a duplicate id and rows with null ids."""
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (0, texts[-1]),
        (None, texts[-2]),
        (None, None),
    ]


def generate_text(
    n_words: int, seed: int, syllables: str = "ka to mi ra ne su lo vi an er"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
