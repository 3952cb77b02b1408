"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output back from Parquet, so a failed stage can be rerun
without the earlier ones. All but the last return the columns of ``documents``.

Every stage processes text without truncation and returns an empty result for empty input. The
first four pass extra columns through unchanged, including nulls, even if their names collide with
the operators' internal columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from ratelab.llm import jaccard, packing, pii, quality, queries, scratch, toxicity


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the standard quality policy.

    Null and empty texts are dropped. Long texts are evaluated in full, duplicate rows are evaluated
    independently, and all columns are preserved.
    """
    return quality.accepted(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, as are all documents if there are no labels. Long texts are scored
    in full, duplicate rows are scored independently, and all columns are preserved.
    """
    training_dfs = (
        queries.read(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return toxicity.accepted(docs, toxicity.fit(*training_dfs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping each cluster's smallest id.

    Exact duplicates are also removed. Texts without words are always kept. Long texts are compared
    in full, and all columns are preserved.
    """
    return jaccard.JaccardJoin(docs, n_words=5, percent=80).deduplicated()


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each document with surrogate values and update ``n_chars`` to match.

    Null and empty texts are unchanged, long texts are scanned in full, duplicate rows get identical
    replacements, and all other columns are preserved.
    """
    passthrough = struct("*").withField("text", lit(""))
    replaced_df = pii.replace(
        docs.select(passthrough.alias("row"), "text"), queries.get_surrogate_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_entities") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return replaced_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and document ``pieces``.

    The ids are little-endian unsigned 32-bit integers. A null or empty text becomes one end token,
    a long text spans several sequences, duplicate rows are all packed, and extra columns are dropped.
    """
    return packing.assemble_sequences(packing.pack(queries.tokenize_into_pieces(docs)))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty table gives an empty result."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return docs
