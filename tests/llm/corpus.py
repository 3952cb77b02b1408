"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string"

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "shard",
    "ids",
    "words",
    "group",
    "n_entities",
    "a.b",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "pa", "ru", "se", "ta", "vo", "wu", "ze", "fa"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "  Leading and   trailing  \n\n"),
    (6, "Grüße, 世界! 🙂 é   İ ΟΔΟΣ ▁low <s> </s> <|endoftext|> it's \x00 \x1c 12.5"),
    (7, " ".join(generate_words(7, 30_000))),
    (8, "x" * 20_000),
    (9, "a b c a b c a b c d\nline\nline\n \n \nline # * <b>"),
    (10, "the same row twice over"),
    (10, "the same row twice over"),
    (None, "a row without an id"),
]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    if add_conflicting_columns:
        columns |= {
            name: pa.array([None] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns))


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
