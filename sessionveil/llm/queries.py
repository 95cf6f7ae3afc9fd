"""Queries that run each operator on a full table in a data folder, with production parameters.

The SQL constants are DuckDB reference implementations of the queries expressible in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from sessionveil.llm.chat import rotate_perspectives
from sessionveil.llm.divergence import audit_sources
from sessionveil.llm.frames import materialize, encode_utf8
from sessionveil.llm.infilling import fill_in_middle, frame_documents
from sessionveil.llm.lines import remove_aligned_blocks
from sessionveil.llm.minhash import SimilarityConfig, group_near_duplicates
from sessionveil.llm.packing import SequenceLimits, pack_examples
from sessionveil.llm.pretokens import model_path
from sessionveil.llm.quality import judge_repetition
from sessionveil.llm.sentence_pieces import encode_pieces
from sessionveil.llm.sharding import assign_shards, record_size
from sessionveil.llm.substrings import remove_repeated_passages
from sessionveil.llm.token_counts import count_tokens
from sessionveil.llm.warc import page_records, read_chunks, write_archives
from sessionveil.storage import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
SHARDS = 24
# Allow enough segments that even eight-token documents can fill a sequence.
DOCUMENT_LIMITS = SequenceLimits(tokens=2_048, segments=256)


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return judge_repetition(read_corpus(spark, folder).select("doc_id", "text")).drop(
        "text"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return count_tokens(docs, model_path(WORD_TOKENIZER)).drop("text")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC with payload deduplication, and return the archived records."""
    archive_uri = resolve_output_folder(spark, output, "archives").uri
    write_archives(read_corpus(spark, folder, "pages"), archive_uri)
    return page_records(read_chunks(spark, archive_uri))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus(spark, folder).select("doc_id", "text"), window=35
    )
    normalized = trim(regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def aligned_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    return remove_aligned_blocks(read_corpus(spark, folder).select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each segment."""
    docs = read_corpus(spark, folder)
    tokenizer_path = model_path(WORD_TOKENIZER)
    segments_df = pack_examples(
        docs, tokenizer_path, end_id=END_ID, limits=DOCUMENT_LIMITS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per speaker, with loss masks."""
    return rotate_perspectives(read_corpus(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.85 and flag the documents to keep."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return group_near_duplicates(docs, SimilarityConfig(0.85)).drop("text")


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, with parity and round-trip check results."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return encode_pieces(docs, model_path(PIECE_MODEL), round_trip=True).drop("text")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text hashes."""
    framed_df = frame_documents(read_corpus(spark, folder).select("doc_id", "text"))
    return fill_in_middle(framed_df, seed=1, digests=True).drop("framed")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language and top ten distinctive terms."""
    return audit_sources(read_corpus(spark, folder), min_documents=10, top_terms=10)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts adjacent."""
    text = encode_utf8("text")
    metadata_df = read_corpus(spark, folder).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    records_df = materialize(metadata_df, resolve_output_folder(spark, None, "records"))
    return assign_shards(records_df, SHARDS, group="content", size="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 35 <= size THEN md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    )) END AS content
    FROM positions
), counted AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS recurs FROM windows
), judged AS (
    SELECT *, bool_or(recurs) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

INFILLING_EXAMPLES_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
), parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<S>' || substr(text, high + 1) AS suffix,
           '<M>' || substr(text, low + 1, high - low) AS middle
    FROM cuts
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS in_lang FROM occurrences
    GROUP BY lang, term HAVING count(DISTINCT document) >= 10
), counts AS (
    SELECT lang, source, term, in_lang, count(document)::HUGEINT AS in_source
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, in_source,
           1 + 1000000000 * (in_source + 2) // sum(in_source + 2) OVER same_source AS p,
           1 + 1000000000 * (in_lang + 2) // sum(in_lang + 2) OVER same_source AS q
    FROM counts WINDOW same_source AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b
      ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
