"""Build training sequences from raw documents: language ID, near-deduplication, secret redaction, mixing and packing.

Each stage consumes the previous stage's output. All stages except the last return only the ``documents`` columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm import language, mixing, queries, secret_scan, simhash
from porchlight.operators.skew import spread
from porchlight.sources.folders import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Limit to one epoch: the corpus was just deduplicated, so mixing only downsamples and never repeats documents.
MIXTURE_CONFIG = mixing.MixtureConfig(queries.WEIGHTS, corpus_share=0.8, max_epochs=1)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, set ``lang`` to the prediction, and drop unidentified documents.

    A document is dropped if its text is null, has no letters or scores below 0.5. All are dropped if none is labelled.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.filter_by_language(docs, language.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 3.

    Null and empty texts form a single cluster. Exact duplicate rows are also collapsed.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders, except example values shared by many sources, and recompute ``n_chars``.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    redacted = secret_scan.redact_secrets(
        docs.select(DOCUMENT_COLUMNS), repository="doc_id", owner="source"
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% by word count, matching the target domain, language and source weights as closely as the data allows.

    A null language or source is treated as its own label. Duplicate rows are kept or dropped together.
    """
    levels = [queries.source_domain(), "lang", "source"]
    return mixing.mix_sources(
        docs.select(DOCUMENT_COLUMNS), MIXTURE_CONFIG, levels, with_epochs=False
    ).rows


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences. A null or empty text yields only the end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = spread(queries.read_corpus_table(spark, sf_dir), "doc_id")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
