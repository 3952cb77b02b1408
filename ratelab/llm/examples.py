"""Bounded sampling of labelled texts for classifier training."""

import itertools

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)


def sample(
    documents: DataFrame,
    labels: DataFrame,
    per_label: int,
    max_chars: int,
    required: tuple = (),
) -> tuple[list[str], list]:
    """Return distinct texts of up to ``max_chars`` with labels, at most ``per_label`` per label.

    ``labels`` has ``doc_id`` and a low-cardinality ``label``. Ids are sampled by hash before any
    text is read, so only sampled texts are shuffled. Rows with a null id, label or text are
    dropped, as are texts with conflicting labels.

    A ``required`` label with only longer texts falls back to the shortest of them, as many as fit
    in ``per_label * max_chars`` characters. Raises ``ValueError`` if none fits.
    """
    labels = labels.select("doc_id", "label").dropna()
    by_hash = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    # Downsample each label to a few times the target size, to bound the rows any task must rank.
    sampled_ids = (
        labels.join(broadcast(labels.groupBy("label").count()), "label")
        .filter(pmod(xxhash64("doc_id"), col("count")) < 2 * per_label + 50)
        .select("doc_id", "label")
        .distinct()
        .withColumn("place", row_number().over(by_hash))
        .filter(col("place") <= per_label)
        .drop("place")
    )
    is_short = length("text") <= max_chars
    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    examples = _collect_distinct_by_id(texts.filter(is_short))
    for label in set(required) - {label for _, label in examples}:
        long_texts = texts.filter(~is_short & (col("label") == label))
        if not long_texts.isEmpty():
            if not (
                fallback := _collect_shortest(
                    long_texts, per_label, per_label * max_chars
                )
            ):
                raise ValueError(
                    f"all texts labelled {label} are too long for the sample"
                )
            examples += fallback
    labels_by_text: dict[str, set] = {}
    for text, label in examples:
        labels_by_text.setdefault(text, set()).add(label)
    unambiguous = sorted(
        text for text, label_set in labels_by_text.items() if len(label_set) == 1
    )
    return unambiguous, [labels_by_text[text].pop() for text in unambiguous]


def _collect_shortest(texts: DataFrame, n: int, max_total_chars: int) -> list[Row]:
    sizes = texts.groupBy("doc_id").agg(F.max(length("text")).alias("size"))
    shortest = sizes.orderBy("size", "doc_id").take(n)
    totals = itertools.accumulate(size for _, size in shortest)
    doc_ids = [
        row.doc_id for row, total in zip(shortest, totals) if total <= max_total_chars
    ]
    return (
        _collect_distinct_by_id(texts.filter(col("doc_id").isin(doc_ids)))
        if doc_ids
        else []
    )


def _collect_distinct_by_id(texts: DataFrame) -> list[Row]:
    deduped = texts.groupBy("doc_id", "label").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    return deduped.select("text", "label").collect()
