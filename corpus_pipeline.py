"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the
previous stage. All stages except the last preserve their input columns, regardless of name, and
an empty input produces an empty output at every stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patronscope.llm import settings
from patronscope.llm.exact_dedup import drop_exact_duplicates
from patronscope.llm.frames import FULL_TEXT_SQL
from patronscope.llm.jaccard_join import drop_near_duplicates
from patronscope.llm.mixing import mix_sources
from patronscope.llm.quality_rules import drop_low_quality
from patronscope.llm.queries import read_documents
from patronscope.workspace import materialize_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, too short, repetitive or non-prose texts. Rules are evaluated per row."""
    return drop_low_quality(docs, settings.quality_rules())


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id.

    Null text is treated as an empty string.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster.

    Texts are matched on the Jaccard similarity of their word 5-grams, with a threshold of 0.8.
    Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows without replacement to 60% of the word count, by domain and language weights.

    A null language or source gets its own small weight. Texts with no words are dropped.
    """
    return mix_sources(docs, settings.SINGLE_EPOCH_MIXTURE, add=())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether decoding is lossless. Null text yields no tokens."""
    encoded = settings.load_tokenizer().round_trip(docs)
    lossless = expr(f"decoded = CAST({FULL_TEXT_SQL} AS BINARY)").alias("lossless")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", lossless)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
