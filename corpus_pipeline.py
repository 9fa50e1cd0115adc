"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage except the last preserves its input columns, regardless of their names. Rows with null
or duplicate ids get no special handling, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    decontamination,
    line_dedup,
    packing,
    quality,
    simhash,
    tokens,
)
from coursepulse.llm.queries import MAX_SEQUENCE_TOKENS
from coursepulse.llm.tables import read_benchmark, read_documents, read_trusted_ids
from coursepulse.session import get_session
from coursepulse.sources.scratch import scratch_scope, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The classifier is trained on the documents in ``sf_dir``, since the labels refer to those.
    """
    with scratch_scope():
        stats_df = quality.compute_document_statistics(read_documents(spark, sf_dir))
        model = quality.train_quality_model(stats_df, read_trusted_ids(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and drop documents with no lines left.

    Each such line is kept in the first text containing it, so a widely copied article is not lost.
    Null and empty texts pass through unchanged.
    """
    return line_dedup.remove_boilerplate(
        docs, line_dedup.BoilerplateConfig(spare_first=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    A null or empty text yields a single-token piece. Use ``packing.assemble_sequences`` to
    concatenate the pieces.
    """
    pieces_df = tokens.tokenize_into_pieces(docs, MAX_SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack_pieces(pieces_df, MAX_SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's documents, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    current_result = None
    for _, stage in STAGES:
        previous_result = current_result
        current_result = materialize_result(stage, spark, docs, sf_dir)
        docs = current_result.rows
        if previous_result:
            previous_result.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="a folder of <table>.parquet")
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)
