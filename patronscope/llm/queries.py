"""Queries that run each operator on the full ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, sha2

from patronscope.llm import settings
from patronscope.llm.credentials import CERTAIN_KINDS, find_secrets
from patronscope.llm.exact_dedup import mark_exact_duplicates
from patronscope.llm.jaccard_join import jaccard_self_join
from patronscope.llm.language import fit_language_model
from patronscope.llm.mixing import mix_sources
from patronscope.llm.personal_data import default_personal_data_model
from patronscope.llm.quality_classifier import fit_quality_model
from patronscope.llm.quality_rules import evaluate_quality
from patronscope.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    compute_shard_id,
)
from patronscope.llm.spans import format_spans
from patronscope.llm.statistics import COUNTS


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _doc_id_modulo(4) == 2
    predictions_df = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _doc_id_modulo(5) == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored_df = fit_quality_model(docs, labels).score(docs)
    predicted = (col("score") >= settings.MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    encoded_df = settings.load_tokenizer().round_trip(
        read_documents(spark, data_dir), packed=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similar documents."""
    return jaccard_self_join(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mixture the size of the corpus, with one row per document occurrence."""
    mixture_df = mix_sources(read_documents(spark, data_dir), settings.FULL_MIXTURE)
    return mixture_df.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    content = expr("CAST(coalesce(text, '') AS BINARY)")
    sizes_df = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(sizes_df, build_uniform_layout(settings.N_SHARDS))
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id(build_uniform_layout(settings.N_SHARDS + 1))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the ``certain`` spans."""
    spans_df = default_personal_data_model(spark).find(read_documents(spark, data_dir))
    return _build_span_report(spans_df, ("email", "ip", "card", "phone"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID in each as kept."""
    return mark_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the ``certain`` spans."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), CERTAIN_KINDS
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, token metrics and quality rule results."""
    results_df = evaluate_quality(
        read_documents(spark, data_dir), settings.quality_rules()
    )
    metrics = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )
    return results_df.select(
        "doc_id", *COUNTS, "base_failed", "kept", "broken_rule", *metrics
    )


def _doc_id_modulo(divisor: int) -> Column:
    """Hash ``doc_id`` into train/test buckets. Null IDs map to -1 and are never held out."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {divisor}, -1)")


def _build_span_report(
    spans_df: DataFrame, kinds_to_count: tuple[str, ...]
) -> DataFrame:
    certain_spans = expr("filter(spans, span -> span.certain)")
    counts = (
        expr(
            f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind}')))"
        )
        for kind in kinds_to_count
    )
    return spans_df.select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(kinds_to_count, counts)),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
