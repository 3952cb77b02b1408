"""Named queries, each applying one operator to a full table with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
Queries return checksums in place of large outputs. Files are written to a new directory under
``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from ratelab import workspace
from ratelab.llm import (
    alignment,
    collocations,
    jaccard,
    language,
    neighbours,
    packing,
    pieces,
    pii,
    quality,
    repeats,
    scratch,
    sharding,
    token_files,
    tokens,
    toxicity,
)
from ratelab.sources import tables

log = logging.getLogger(__name__)

N_SHARDS = 40
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Anyone with the key can run a dictionary attack on the surrogates, so set your own for real data.
SURROGATE_KEY_SETTING = "spark.ratelab.surrogates.secret"
PUBLIC_SURROGATE_KEY = "not a secret"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(tables.path(data_dir, table))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards of equal row counts and read back each document's location."""
    shuffled_df = sharding.shuffle(
        read(spark, data_dir, "documents"), N_SHARDS, sharding.text_size()
    )
    return sharding.write(
        shuffled_df, workspace.new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 90% Jaccard similarity on 3-word shingles."""
    return jaccard.JaccardJoin(
        read(spark, data_dir, "documents"), n_words=3, percent=90
    ).classes()


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document's text with surrogates."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace(documents, get_surrogate_key(spark))


def get_surrogate_key(spark: SparkSession) -> str:
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    if key == PUBLIC_SURROGATE_KEY:
        log.warning(
            "surrogates are drawn with a public key; set %s", SURROGATE_KEY_SETTING
        )
    return key


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    documents = read(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(
        documents, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    model_path = tokens.vocabulary_path(PIECE_MODEL)
    encoded_df = pieces.encode(read(spark, data_dir, "documents"), model_path)
    return pieces.decode(encoded_df, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return their positions."""
    chunks = tokenize_into_pieces(read(spark, data_dir, "documents"))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize each document, append end token 0 and split it into chunks that fit a sequence."""
    return packing.cut(documents, tokens.vocabulary_path(WORD_VOCABULARY), end_id=0)


def fused_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document, keyed by ``page_id`` or ``doc_id``.

    Pages have HTML and a URL. Documents have no declared language and use ``source`` as the host.
    """
    documents = read(spark, data_dir, "documents")
    pages = language.parse_pages(read(spark, data_dir, "pages"))
    combined_df = documents.select(
        "doc_id", "text", col("source").alias("host")
    ).unionByName(
        pages.select("page_id", "text", "host", "declared"), allowMissingColumns=True
    )
    passthrough_cols = ["doc_id", "page_id", "host", "declared"]
    return language.identify_languages(
        combined_df, language.fit(documents), passthrough_cols
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to range-coded files, read them back and checksum them."""
    output_dir = workspace.new_scratch_path(spark, "tokens")
    vocabulary_path = tokens.vocabulary_path(WORD_VOCABULARY)
    token_files.write(
        read(spark, data_dir, "documents"), output_dir, vocabulary_path, end_id=2
    )
    return token_files.read(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and pass/fail result under the standard policy.

    The ledger is materialized and reused for both the results and the ablation. For a document
    rejected by exactly one rule, ``deciding_rule`` names that rule and ``n_decided`` counts the
    documents that would be accepted if it were removed.
    """
    policy = quality.STANDARD_POLICY
    ledger_df = scratch.materialize(
        quality.ledger(read(spark, data_dir, "documents")), "ledger"
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    # Small enough to broadcast: one row per rule.
    ablation_df = broadcast(quality.compute_rule_ablation(ledger_df, policy))
    is_sole_failure = col("failures").bitwiseAND(policy.mask) == col("bit")
    return ledger_df.join(ablation_df, is_sole_failure, "left").select(
        *base_cols,
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        policy.keeps().alias("kept"),
        lit(policy.version).alias("policy_version"),
        col("rule").alias("deciding_rule"),
        "n_decided",
        *ledger_df.drop(*base_cols).columns,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.IvfIndex(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and add corpus support counts."""
    aligner = alignment.Aligner(
        *map(tokens.vocabulary_path, (BYTE_VOCABULARY, PIECE_MODEL))
    )
    aligned_df = aligner.align(read(spark, data_dir, "documents"))
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned_df = aligned_df.select(
        *summary_cols, digest.alias("groups_sha256"), "id_pairs"
    )
    aligned_df = scratch.materialize(aligned_df, "alignments")
    pair_counts = scratch.materialize(aligner.count_pairs(aligned_df), "pair-counts")
    support_df = aligner.with_support(aligned_df, pair_counts)
    return support_df.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words with 100+ occurrences."""
    return collocations.top(collocations.mine(read(spark, data_dir, "documents")), 2000)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats.remove(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
