"""Queries that run the corpus operators on a data directory with their production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    tokens,
)
from coursepulse.llm.keys import hash128
from coursepulse.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_trusted_ids,
)
from coursepulse.sources.store import Store

MAX_SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24

# Per-record overhead in a shard, in addition to the text.
_RECORD_HEADER_BYTES = 8


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the item and its position."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.detect_contamination(docs, benchmark)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the resulting usage terms."""
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*license_scan.BASE_NOTICES)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return (
        license_scan.scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("findings.label").alias("labels"),
            "score",
            "terms",
        )
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its group and whether it is kept."""
    return embedding_dedup.group_embeddings(read_embeddings(spark, data_dir))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.group_by_simhash(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not held out."""
    docs = read_documents(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = tokens.tokenize_into_pieces(
        read_documents(spark, data_dir), MAX_SEQUENCE_TOKENS
    )
    manifest_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(manifest_df, MAX_SEQUENCE_TOKENS)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        hash128("text").alias("text_digest"),
    )
    sharded_df = sharding.assign_shards(manifest_df, "text_digest", "size", NUM_SHARDS)
    return sharded_df.drop("text_digest").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return line_dedup.clean_texts(read_documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels not held out."""
    stats_df = quality.compute_document_statistics(read_documents(spark, data_dir))
    model = quality.train_quality_model(stats_df, read_trusted_ids(spark, data_dir))
    return quality.score_quality(stats_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )
