"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
All stages process texts of any length without truncation, pass through null languages and sources,
ignore extra columns, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when

from sessionveil.llm.lines import remove_aligned_blocks
from sessionveil.llm.minhash import SimilarityConfig, group_near_duplicates
from sessionveil.llm.packing import pack_examples
from sessionveil.llm.pretokens import model_path
from sessionveil.llm.quality import RepetitionRules, judge_repetition
from sessionveil.llm.queries import DOCUMENT_LIMITS, END_ID, WORD_TOKENIZER, read_corpus
from sessionveil.llm.substrings import remove_repeated_passages
from sessionveil.storage import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_MIN_WORDS_PATTERN = rf"^(?:\s*+\S++){{{RepetitionRules().min_words}}}"


def _update_lengths_and_filter(docs: DataFrame, modified_condition: str) -> DataFrame:
    """Recompute ``n_chars`` for modified documents and drop those below the minimum word count."""
    # Spark won't push the filter below a generator, so the text removal is evaluated only once.
    flagged_df = docs.select(
        inline(array(struct(*COLUMNS, expr(modified_condition).alias("was_cut"))))
    )
    filtered_df = flagged_df.filter(
        ~col("was_cut") | col("text").rlike(_MIN_WORDS_PATTERN)
    )
    length = when(col("was_cut"), F.length("text")).otherwise(col("n_chars"))
    return filtered_df.withColumn("n_chars", length).select(COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or blank text.

    Duplicate rows are either all kept or all dropped.
    """
    return judge_repetition(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, dropping documents reduced below 20 words.

    Duplicate rows get the same removals. Rows with a null ID or text pass through unchanged.
    """
    return _update_lengths_and_filter(
        remove_aligned_blocks(docs.select(COLUMNS)), "size(removed_lines) > 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster, plus rows with a null ID.

    Identical rows are deduplicated. Null and blank texts never match as near duplicates.
    """
    clustered_df = group_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(0.8, shingle_words=5)
    )
    deduped_df = clustered_df.filter("kept").select(COLUMNS)
    # Unique IDs rule out duplicate rows, so skip distinct() to avoid another shuffle of the texts.
    return (
        deduped_df
        if docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
        else deduped_df.distinct()
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, dropping documents reduced below 20 words.

    Duplicate rows match each other. Rows with a null ID or text pass through unchanged.
    """
    return _update_lengths_and_filter(
        remove_repeated_passages(docs.select(COLUMNS), window=35), "n_removed > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2,048-token sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end token.
    """
    return pack_examples(
        docs, model_path(WORD_TOKENIZER), end_id=END_ID, limits=DOCUMENT_LIMITS
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the packed chunks.

    Each stage is checkpointed as Parquet under ``output_dir`` (by default, a new subfolder of the
    shared folder) and read back by the next. Pass the ``output_dir`` of an interrupted run to
    resume after its last completed stage. Columns not listed in ``COLUMNS`` are ignored.
    """
    output_folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        table = output_folder / f"{stage_number}-{stage_name}"
        if not table.is_complete():
            table.save(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(table.uri)
    return docs
