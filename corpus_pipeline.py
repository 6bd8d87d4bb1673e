"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.

Stage order matters, because each stage sees only the previous stage's output. A multi-line near
duplicate loses its shared lines before fingerprinting, so its unique lines remain as a document.
A repeated passage is kept only in the first document that contains it, so it is lost from the
corpus if a later stage drops that document.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from edgemate import llm
from edgemate.llm.queries import read_corpus_table, packing_layout
from edgemate.plans.checkpoints import CountedFrame, checkpoint_scope
from edgemate.plans.files import new_work_path

logger = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from labelled data.

    Null and empty texts are dropped. Only the text is evaluated, so duplicates get the same result.
    """
    rules = llm.learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return llm.drop_low_quality(docs, rules)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate blocks of lines, drop documents left empty, and recompute ``n_chars``.

    Keeps the first occurrence, ordered by id with nulls last. Null and empty texts pass through
    unchanged, and rows with the same id and text are treated as one document.
    """
    deduped_df = llm.drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the lowest id in each cluster.

    Null ids sort last, duplicate rows collapse to one, and texts without words form one cluster.
    """
    return llm.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, null and empty items never match, and duplicate rows get the
    same result.
    """
    return llm.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences with an even mix of sources.

    Null text is treated as empty. Rows with a null source and duplicate rows are all packed.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Each intermediate output is deleted from the shared directory once the next one is written.
    """
    current = CountedFrame(read_corpus_table(spark, sf_dir), 0)
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        with checkpoint_scope():
            stage(spark, current.df, sf_dir).write.parquet(path)
        current.release()
        output_df = spark.read.parquet(path)
        current = CountedFrame(output_df, output_df.count(), path=path)
        logger.info("%s: %d rows", name, current.rows)
    return current.df
