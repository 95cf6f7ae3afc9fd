"""Merkle-tree document fingerprints, built with native Spark SQL functions only.

Leaves are paragraphs (lines), their parents are sections, and the root hashes all sections.
Sections use content-defined chunking: a section ends after a blank paragraph or one whose hash ends
in a boundary digit (one in four). Because boundaries depend on content rather than position, an
edit changes only the branch that contains it.

Each leaf also stores short phrase hashes, used to measure how much of an edited paragraph is
unchanged. Phrase splitting restarts at each punctuation mark, so an edit affects phrase hashes only
up to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sessionveil.llm.frames import bound, with_struct_fields

_SECTION_ENDING_DIGITS = ("0", "4", "8", "c")

# Java regex character classes use a lookup table for Latin-1 literals but test others one by one.
_DELIMITERS = r" \t\n\r.,;:!?。"
# Up to four words plus trailing delimiters. Both are bounded so the phrase length fits in a byte.
_PHRASE_PATTERN = rf"(?:[^{_DELIMITERS}]{{1,32}}+ ?+){{1,4}}+[{_DELIMITERS}]{{0,8}}+|[{_DELIMITERS}]{{1,8}}+"
_LENGTH_MASK = 0xFF


def _digest(level: str, content: Column) -> Column:
    """Hash content with a level prefix so paragraph, section and root hashes cannot collide."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _hash_phrases(paragraph: Column) -> Column:
    """Encode each phrase as a bigint: a 56-bit hash with the phrase length in the lowest byte."""

    def hash_with_length(phrase: Column) -> Column:
        return xxhash64(phrase).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length(phrase))

    terminated = concat(paragraph, lit("\n"))
    return transform(
        regexp_extract_all(terminated, lit(_PHRASE_PATTERN), 0), hash_with_length
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` hash and ``sections``.

    Each section has a ``hash``, the 0-based index of its ``first`` paragraph and ``paragraphs``.
    Each paragraph has a ``hash``, ``chars`` (code points, including the newline) and ``phrases``.
    Null is treated as empty text. Roots are equal if and only if the texts are equal.
    """

    def build_leaf(paragraph: Column) -> Column:
        return struct(
            _digest("paragraph", paragraph).alias("hash"),
            (length(paragraph) + 1).alias("chars"),
            _hash_phrases(paragraph).alias("phrases"),
        )

    def build_sections(leaves: Column) -> Column:
        def is_section_end(position: Column) -> Column:
            leaf = leaves[position - 1]
            is_hash_boundary = substring(leaf["hash"], -1, 1).isin(
                *_SECTION_ENDING_DIGITS
            )
            return is_hash_boundary | (leaf["chars"] == 1) | (position == size(leaves))

        def build_section(start: Column, end: Column) -> Column:
            paragraphs = F.slice(leaves, start + 1, end - start)
            digest = _digest("section", array_join(paragraphs["hash"], ""))
            return struct(
                digest.alias("hash"),
                start.alias("first"),
                paragraphs.alias("paragraphs"),
            )

        def split_at_boundaries(ends: Column) -> Column:
            return zip_with(
                F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_section
            )

        return bound(
            F.filter(sequence(lit(1), size(leaves)), is_section_end),
            split_at_boundaries,
        )

    def build_root(sections: Column) -> Column:
        root = _digest("root", array_join(sections["hash"], ""))
        return struct(root.alias("root"), sections.alias("sections"))

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return bound(bound(leaves, build_sections), build_root)


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the length-weighted Dice similarity (0 to 1) of two trees' distinct phrases.

    Short-circuits to 1 when the root hashes match.
    """

    def get_phrases(tree: Column) -> Column:
        return flatten(flatten(tree["sections"]["paragraphs"])["phrases"])

    def sum_lengths(phrases: Column) -> Column:
        def add_length(acc: Column, phrase: Column) -> Column:
            return acc + phrase.bitwiseAND(_LENGTH_MASK)

        return aggregate(phrases, lit(0).cast("bigint"), add_length)

    shared_length = sum_lengths(
        array_intersect(get_phrases(left_tree), get_phrases(right_tree))
    )
    total_length = sum_lengths(array_distinct(get_phrases(left_tree))) + sum_lengths(
        array_distinct(get_phrases(right_tree))
    )
    return when(left_tree["root"] == right_tree["root"], 1.0).otherwise(
        2 * shared_length / total_length
    )


def first_difference(left_tree: Column, right_tree: Column) -> Column:
    """Return the index of the first paragraph that differs, or null if the trees are equal.

    Paragraphs are compared only within the first mismatched pair of sections.
    """

    def find_first_mismatch(left: Column, right: Column) -> Column:
        hash_matches = zip_with(
            left["hash"], right["hash"], lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(hash_matches, False) - 1).cast("int")

    def find_changed_paragraph(section_idx: Column) -> Column:
        left = get(left_tree["sections"], section_idx)
        right = get(right_tree["sections"], section_idx)
        offset = find_first_mismatch(left["paragraphs"], right["paragraphs"])
        return coalesce(left["first"], right["first"]) + coalesce(offset, lit(0))

    changed_section_idx = find_first_mismatch(
        left_tree["sections"], right_tree["sections"]
    )
    return when(
        left_tree["root"] != right_tree["root"],
        bound(changed_section_idx, find_changed_paragraph),
    )


def fingerprint_documents(docs: DataFrame, **versions: str) -> DataFrame:
    """Add the Merkle ``tree`` of ``text`` and its root hash as ``fingerprint``, without a shuffle.

    Each keyword argument names a text column to compare against. ``draft="old_text"`` adds
    ``draft_fingerprint``, ``near_draft`` (see ``tree_similarity``) and ``draft_first_edit``.
    Ids are ignored, and duplicate rows get the same result. Runtime is linear in text length.
    Null text is treated as empty, and empty input returns an empty DataFrame.
    """
    columns = {
        "text": "text",
        **{f"other_{name}": column for name, column in versions.items()},
    }
    trees = struct(
        *(merkle_tree(column).alias(name) for name, column in columns.items())
    )

    def compare_versions(trees: Column) -> Column:
        text_tree = trees["text"]
        results = [text_tree["root"].alias("fingerprint"), text_tree.alias("tree")]
        for name in versions:
            version_tree = trees[f"other_{name}"]
            results += [
                version_tree["root"].alias(f"{name}_fingerprint"),
                tree_similarity(text_tree, version_tree).alias(f"near_{name}"),
                first_difference(text_tree, version_tree).alias(f"{name}_first_edit"),
            ]
        return struct(*results)

    return with_struct_fields(docs, bound(trees, compare_versions))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the paragraphs added or removed between two snapshots of ``doc_id`` and ``tree``.

    Documents with matching roots are pruned first, then sections with matching hashes, so only
    changed branches are exploded. Returns ``doc_id``, ``change`` (``removed`` or ``added``),
    ``section`` and ``paragraph`` (0-based indices in the snapshot containing the paragraph) and
    ``chars``. Moved paragraphs are not reported. An unmatched document is reported as entirely
    removed or added; this includes documents with a null id, and every document when the other
    snapshot is empty. Duplicate rows produce duplicate changes, and other columns are ignored.
    """

    def anti_join_both_ways(dfs: list[DataFrame]) -> list[DataFrame]:
        join_keys = ["doc_id", "hash"]
        return [
            left.join(right.select(join_keys), join_keys, "anti")
            for left, right in (dfs, dfs[::-1])
        ]

    changed_docs = anti_join_both_ways(
        [
            df.select("doc_id", col("tree.root").alias("hash"), "tree")
            for df in (old_df, new_df)
        ]
    )
    changed_sections = anti_join_both_ways(
        [
            df.select(
                "doc_id", posexplode("tree.sections").alias("section", "node")
            ).select("doc_id", "section", "node.*")
            for df in changed_docs
        ]
    )
    removed, added = anti_join_both_ways(
        [
            df.select("doc_id", "section", "first", posexplode("paragraphs")).select(
                "doc_id",
                "section",
                (col("first") + col("pos")).alias("paragraph"),
                "col.*",
            )
            for df in changed_sections
        ]
    )
    changes = removed.withColumn("change", lit("removed")).unionByName(
        added.withColumn("change", lit("added"))
    )
    return changes.select("doc_id", "change", "section", "paragraph", "chars")
