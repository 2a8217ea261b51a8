"""Training corpus pipeline: language filtering, near-duplicate removal, decontamination, PII masking, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from cashweir.llm import bpe
from cashweir.llm.byte_level import resolve_tokenizer_path
from cashweir.llm.decontamination import drop_contaminated
from cashweir.llm.jaccard_join import drop_near_duplicates
from cashweir.llm.language_id import drop_unidentified, train_dictionaries
from cashweir.llm.pii import mask_pii
from cashweir.llm.queries import BYTE_VOCABULARY, LANGUAGE_FOLDS, read_corpus_table
from cashweir.llm.selection import held_out
from cashweir.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on labelled documents, and drop documents not classified by a clear margin.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are classified like any other.
    """
    return drop_unidentified(
        docs, train_dictionaries(docs.where(~held_out(LANGUAGE_FOLDS)))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Identical rows are reduced to one. Rows with no ID or no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    masked_df = mask_pii(docs.select(struct("*").alias("row"), "text"))
    updated_row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("masked").cast(docs.schema["n_chars"].dataType)
        )
    return masked_df.select(
        when(col("masked").isNull(), col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether the round trip is ``lossless``. Null is treated as empty."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
