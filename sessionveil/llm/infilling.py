"""Build fill-in-the-middle (FIM) examples from seekable compressed texts.

The middle of a document is moved to the end so that a left-to-right model learns infilling; see
Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022. The corpus is
compressed into frames once. Each epoch then samples new split points using only the frames'
character counts, decompresses the one or two frames containing them, and reuses the rest unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    exists,
    least,
    lit,
    sha2,
    struct,
    try_element_at,
    when,
)

from sessionveil.llm.frames import bound, with_struct_fields
from sessionveil.llm.seekable import (
    FRAME_BYTES,
    FRAMED_SCHEMA,
    FramedText,
    compress_texts,
    map_rows,
)

PLAIN = "plain"
# Order of the prefix (0), middle (1) and suffix (2) in each FIM form.
_PART_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_EXAMPLE_SCHEMA = f"""
    n bigint, form string, prefix_chars bigint, middle_chars bigint, framed {FRAMED_SCHEMA},
    output_sha256 string, restored_sha256 string
"""


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of an example's prefix, middle and suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        markers = self.encoded()
        nested = any(left in right for left, right in permutations(markers, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(markers, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError("sentinels that can overlap would make examples ambiguous")

    def encoded(self) -> list[bytes]:
        return [marker.encode() for marker in (self.prefix, self.middle, self.suffix)]


def frame_documents(
    docs: DataFrame,
    sentinels: Sentinels = Sentinels(),
    *,
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Replace ``text`` with the compressed ``framed`` column and add a ``holds_sentinel`` flag.

    Null text is treated as empty. Save the result to generate examples from it repeatedly.
    """
    text = coalesce("text", lit(""))
    markers = lit([marker.decode() for marker in sentinels.encoded()])
    flagged = docs.withColumn(
        "holds_sentinel", exists(markers, lambda x: text.contains(x))
    )
    return compress_texts(flagged, frame_bytes=frame_bytes)


def fill_in_middle(
    framed: DataFrame,
    sentinels: Sentinels = Sentinels(),
    *,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    digests: bool = False,
) -> DataFrame:
    """Convert each ``frame_documents`` row to an example, stored in ``framed``, without a shuffle.

    Four 32-bit random values are derived from the SHA-256 of ``<seed>:<doc_id>``, so task retries
    are deterministic. The first two split the ``n`` code points into a prefix, middle and suffix,
    any of which may be empty. The third samples ``percent`` percent of the documents, and the
    fourth selects their ``form``: ``spm`` (suffix, prefix, middle) or ``psm``, with each part
    preceded by its sentinel. Unsampled documents stay ``plain``, with null ``prefix_chars`` and
    ``middle_chars``.

    If ``digests`` is set, the frames are streamed to compute ``output_sha256`` and
    ``restored_sha256``, the hash of the text rebuilt from only the example and its form. Otherwise
    both are null.

    A document also stays plain if its text is null, empty or contains a sentinel, or if its id is
    null. Longer texts need no extra decompression to split. Duplicate rows get the same result,
    and empty input produces empty output.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("a percentage lies between 0 and 100")
    n = coalesce(try_element_at("framed.ends", lit(-1)), lit(0))

    def sample_cuts(digest: Column) -> Column:
        draws = [
            conv(digest.substr(pos, 8), 16, 10).cast("bigint") for pos in (1, 9, 17, 25)
        ]
        cut_a = draws[0] % (n + 1)
        cut_b = draws[1] % (n + 1)
        is_sampled = (n > 0) & ~col("holds_sentinel") & (draws[2] % 100 < percent)
        form = when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
        return struct(
            n.alias("n"),
            when(is_sampled, form).otherwise(PLAIN).alias("form"),
            when(is_sampled, least(cut_a, cut_b)).alias("prefix_chars"),
            when(is_sampled, F.abs(cut_a - cut_b)).alias("middle_chars"),
        )

    hash_key = concat(lit(f"{seed}:"), col("doc_id").cast("string"))
    example = map_rows(
        framed.sparkSession,
        partial(_build_example, sentinels=sentinels, digests=digests),
        _EXAMPLE_SCHEMA,
        framed=col("framed"),
        cuts=bound(sha2(hash_key, 256), sample_cuts),
    )
    return with_struct_fields(framed, example).drop("holds_sentinel")


def restore_order(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Invert ``fill_in_middle`` using only the ``framed`` and ``form`` columns.

    The resulting ``framed`` is null if the input is null, the form is unknown, or the sentinels are
    missing or misplaced.
    """

    def restore(framed: dict | None, form: str | None) -> dict | None:
        text = framed and _restore_example(FramedText(**framed), form, sentinels)
        return text and vars(text)

    arguments = {name: col(name) for name in ("framed", "form")}
    restored = map_rows(examples.sparkSession, restore, FRAMED_SCHEMA, **arguments)
    return examples.withColumn("framed", restored)


@cache
def _frame_sentinels(sentinels: Sentinels) -> list[FramedText]:
    return [FramedText.of(marker) for marker in sentinels.encoded()]


def _build_example(
    framed: dict | None, cuts: dict, sentinels: Sentinels, digests: bool
) -> dict:
    text = FramedText(**framed) if framed else FramedText([], [])
    form = cuts["form"]
    if form != PLAIN:
        parts = text.split(
            cuts["prefix_chars"], cuts["prefix_chars"] + cuts["middle_chars"]
        )
        markers = _frame_sentinels(sentinels)
        text = FramedText.joined(
            chain(*((markers[part], parts[part]) for part in _PART_ORDERS[form]))
        )
    example = {**cuts, "framed": vars(text)}
    if digests:
        example["output_sha256"] = text.sha256()
        example["restored_sha256"] = _restore_example(text, form, sentinels).sha256()
    return example


def _restore_example(
    example: FramedText, form: str | None, sentinels: Sentinels
) -> FramedText | None:
    if form not in _PART_ORDERS:
        return example if form == PLAIN else None
    markers = [sentinels.encoded()[part] for part in _PART_ORDERS[form]]
    starts = example.find(*markers)
    if None in starts or starts[0] or starts != sorted(starts):
        return None
    spans = (
        (start, start + len(marker.decode())) for start, marker in zip(starts, markers)
    )
    parts = dict(zip(_PART_ORDERS[form], example.split(*chain(*spans))[2::2]))
    return FramedText.joined(parts[part] for part in sorted(parts))
