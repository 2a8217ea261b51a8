"""Reports that run each operator with default parameters on a directory of Parquet tables, with one row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cashweir.llm import bpe
from cashweir.llm.byte_level import resolve_tokenizer_path
from cashweir.llm.chat_format import format_chats, audit_formatted_chats
from cashweir.llm.chat_grammar import ChatTemplate
from cashweir.llm.decontamination import find_contamination
from cashweir.llm.jaccard_join import jaccard_groups
from cashweir.llm.language_id import identify_languages, train_dictionaries
from cashweir.llm.lattice import PieceVocabulary
from cashweir.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from cashweir.llm.lm_scoring import score_documents
from cashweir.llm.neighbours import nearest_neighbours
from cashweir.llm.pii import PII_KINDS, find_pii
from cashweir.llm.selection import held_out
from cashweir.llm.token_counts import count_tokens
from cashweir.sources.location import Location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Number of folds for each model; one fold is held out from training.
LANGUAGE_FOLDS, LIKELIHOOD_FOLDS = 5, 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_groups(read_corpus_table(spark, data_dir), count_links=count_links)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
    )
    over_limit = col("n_tokens") > limit
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_pretokens"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the family of its most probable confirmed notice, or unknown."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    top_notice = array_max(
        transform(confirmed, lambda notice: struct(notice.probability, notice.family))
    )
    family = coalesce(top_notice["family"], lit(UNKNOWN))
    scanned = scan_licenses(docs, train_license_model(docs))
    return scanned.select("doc_id", family.alias("license"), "licenses", "notices")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score margin. A fifth of the documents is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    dictionaries = train_dictionaries(docs.where(~held_out(LANGUAGE_FOLDS)))
    texts = docs.select("doc_id", held_out(LANGUAGE_FOLDS).alias("held_out"), "text")
    return identify_languages(texts, dictionaries).drop("text")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % query_every == 0), k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end. Per-kind counts and the digest exclude obfuscated spans."""
    scanned = find_pii(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_span(span: Column) -> Column:
        return concat_ws(":", span.kind, span.start, span.end)

    return scanned.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        _digest(transform(plain_spans, format_span)).alias("base_sha256"),
        array_join(transform("pii_spans", format_span), ",").alias("spans"),
        (size("pii_spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations. A tenth is held out from training."""
    vocabulary = PieceVocabulary.read(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return score_documents(
        read_corpus_table(spark, data_dir), vocabulary, held_out(LIKELIHOOD_FOLDS)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training texts, with the spans of the assistant's messages."""
    return format_chats(
        read_corpus_table(spark, data_dir, "conversations"), ChatTemplate()
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of the parsed turns and the training target text."""
    template = ChatTemplate()
    return audit_formatted_chats(format_chats(turns, template), template)


def _digest(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)
