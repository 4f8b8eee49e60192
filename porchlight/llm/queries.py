"""Predefined jobs that apply the operators to whole tables and return one compact, comparable row per result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm import (
    katz,
    language,
    mixing,
    neighbours,
    packing,
    personal_data,
    secret_scan,
    simhash,
    tokens,
)
from porchlight.llm.warc import WebArchive
from porchlight.operators.skew import spread
from porchlight.sources.folders import create_scratch_folder
from porchlight.sources.tables import table_folder

DOCUMENT_LIMITS = packing.PackingLimits(
    tokens=1024, segments=64, loss_tokens=1024, padding=8
)
# Sources by domain; unlisted sources default to web.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "reference": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
# Half of the tokens come from the web. Within each domain, English has three times the weight of any other language.
WEIGHTS = {
    ("web",): 10,
    ("books",): 4,
    ("reference",): 3,
    ("news",): 3,
    (mixing.ANY, "en"): 3,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_folder(spark, data_dir, name).path)


def source_domain() -> Column:
    """Map a document's source to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    docs = _read_repartitioned_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_in_fold(2, of=4)
    )
    model = language.train_identifier(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("language.label").alias("lang_pred"),
        "language.score",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces, each with a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir)).drop(
        "token_ids", "loss_mask"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack the given documents as in :func:`packed_documents`, keeping the token ids and loss masks."""
    pieces = packing.pack_examples(tokens.tokenize(docs), DOCUMENT_LIMITS)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    size = F.col("example_tokens").alias("doc_tokens")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        size,
        "sequence_id",
        "offset",
        "token_ids",
        "loss_mask",
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many words as the corpus has in the target proportions, with one row per sampled document and epoch."""
    domain = source_domain().alias("domain")
    length = tokens.word_count(F.col("text")).alias("n_tokens")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", domain, "lang", "source", length
    )
    return mixing.mix_sources(
        docs, mixing.MixtureConfig(WEIGHTS, max_epochs=2), tokens=F.col("n_tokens")
    ).rows


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans, with counts and a digest of the core kinds."""
    pii_df = personal_data.find_personal_data(
        _read_repartitioned_documents(spark, data_dir)
    )
    kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]
    return pii_df.select("doc_id", *_span_summary("personal_data", kinds))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_repartitioned_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets and verdicts, treating the document as a repository and its source as the owner."""
    docs = _read_repartitioned_documents(spark, data_dir)
    secrets_df = secret_scan.find_secrets(
        docs, repository="doc_id", owner="source", keep=["doc_id"]
    )
    kinds = [detector.kind for detector in secret_scan.CORE_DETECTORS]
    verdicts = F.array_join("secrets.verdict", ",").alias("verdicts")
    return secrets_df.select("doc_id", *_span_summary("secrets", kinds), verdicts)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a web archive, read the records back through its index and return their metadata."""
    archive = WebArchive(
        spark, archive_dir or create_scratch_folder(spark, "web-archive").path
    )
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    records = archive.read_records(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(
        index, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    ).neighbours


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model trained on 80% of the documents."""
    docs = _read_repartitioned_documents(spark, data_dir)
    model = katz.train_katz(docs.filter(~_is_in_fold(1, of=5)), order=2)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = katz.score_texts(docs, model)
    return scores.select(
        "doc_id",
        _is_in_fold(1, of=5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir), "doc_id")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes to the given fold. A null id belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _span_summary(spans: str, core_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column | str) -> Column:
        formatted = F.transform(
            selected,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in core_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
