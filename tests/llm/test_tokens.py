import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionveil.llm import pretokens
from sessionveil.llm.batches import _reset_caches_on_new_call, hash_values
from sessionveil.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_examples,
)
from sessionveil.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from tests.llm.corpora import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    create_docs_df,
    random_sentence,
    add_conflicting_columns,
)

REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (WORD_TOKENIZER, BYTE_TOKENIZER)
}
ENCODERS = {
    path: pretokens.json_encoder(tokenizer.to_str().encode())
    for path, tokenizer in REFERENCE_TOKENIZERS.items()
}
FRAGMENTS = [
    *"aZ1.,×' \n\t\r\u00a0\u2003\x85\x1c\u0301éΣ",
    "'s",
    "<|endoftext|>",
    "the",
]


def _reference_token_ids(text, path=WORD_TOKENIZER):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_pretoken_encoding_matches_full_text_encoding(path, texts):
    assert ENCODERS[path].separates is pretokens.is_space_or_stop
    token_ids, offsets = ENCODERS[path].encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [_reference_token_ids(text, path) for text in texts]


def test_add_prefix_space_disables_pretoken_splitting():
    config = json.loads(REFERENCE_TOKENIZERS[BYTE_TOKENIZER].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert pretokens.json_encoder(json.dumps(config).encode()).separates is None


def test_worker_caches_encoder_until_call_id_changes():
    def get_encoder(call_id):
        _reset_caches_on_new_call(call_id)
        return pretokens.json_encoder(model_bytes)

    model_bytes = REFERENCE_TOKENIZERS[WORD_TOKENIZER].to_str().encode()
    assert get_encoder("one") is get_encoder("one") is not get_encoder("another")


def test_encoder_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 10)
    encoder = pretokens.CachedEncoder(
        lambda texts: [[len(text)] for text in texts], None
    )
    for size in range(1, 40):
        assert encoder.lengths([b"x" * size, b"y"]).tolist() == [1, 1]
        assert len(encoder._cache) <= 10


@pytest.mark.parametrize("size", [0, 1, 1_000])
def test_token_count_table_matches_only_stored_keys(size):
    keys = hash_values([b"%d" % i for i in range(2 * size + 1)])
    count_table = TokenCountTable(keys[:size], np.arange(size))
    assert count_table.get(keys).tolist() == [*range(size), *[-1] * (size + 1)]


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS)
def test_token_counts_match_reference_tokenizer(spark, path):
    texts = [*EDGE_CASE_TEXTS, "a " * 2_048, "a " * 2_049, random_sentence(1, 400_000)]
    docs_df = create_docs_df(spark, texts)
    count_table = build_token_count_table(docs_df, path, entries=50)
    assert count_table.get(hash_values([b" a"])).tolist() == [1]
    rows_by_id = collect_by_id(
        count_tokens(docs_df, path, table=count_table).drop("text")
    )
    for doc_id, text in enumerate(texts):
        expected_count = len(_reference_token_ids(text, path))
        assert tuple(rows_by_id[doc_id])[1:] == (
            len((text or "").encode()),
            expected_count,
            expected_count > 2_048,
        )


def _check_packing(segments, expected, limits):
    """Assert that each token is packed once and sequences are contiguous and within limits."""
    token_ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(token_ids_by_doc[segment.doc_id])
        assert segment.doc_tokens == len(expected[segment.doc_id])
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        sequences[segment.sequence_id].append(segment)
    assert token_ids_by_doc == expected
    for sequence_segments in sequences.values():
        used_tokens = 0
        for segment in sorted(sequence_segments, key=lambda segment: segment.offset):
            assert (
                segment.offset == used_tokens
                and segment.length == len(segment.ids) // 4 > 0
            )
            used_tokens += segment.length
        assert (
            used_tokens <= limits.tokens and len(sequence_segments) <= limits.segments
        )
        assert (
            sum(segment.loss_tokens for segment in sequence_segments)
            <= limits.loss_tokens
        )
    return len(sequences)


def test_packing_preserves_all_tokens_with_little_padding(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_sentence(seed, seed * 7 % 150) for seed in range(5_000)),
    ]
    texts.append(random_sentence(0, 9_000))
    limits = SequenceLimits(tokens=1_024, loss_tokens=1_024)
    segments_df = pack_examples(
        create_docs_df(spark, texts, 2), WORD_TOKENIZER, end_id=1, limits=limits
    )
    expected = {
        doc_id: [*_reference_token_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    num_sequences = _check_packing(segments_df.collect(), expected, limits)
    assert sum(map(len, expected.values())) > 0.98 * num_sequences * limits.tokens


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    rows = [
        (n, random_sentence(n, n % 30) or None, random_sentence(-n, n * 3 % 17))
        for n in range(300)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, question string, text string"
    )
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48)
    segments = pack_examples(
        examples_df, WORD_TOKENIZER, end_id=1, limits=limits, prompt="question"
    )
    segments = segments.collect()
    _check_packing(
        segments,
        {
            doc_id: [*_reference_token_ids(prompt), *_reference_token_ids(text), 1]
            for doc_id, prompt, text in rows
        },
        limits,
    )
    assert sum(segment.loss_tokens for segment in segments) == sum(
        len(_reference_token_ids(row[2])) + 1 for row in rows
    )


def test_dot_product_packing_groups_complementary_items():
    demands = np.array([[6, 2], [3, 2], [2, 6], [4, 8], [5, 2]])
    bins = pack_bins_by_dot_product(demands, np.array([10, 10]))
    assert [sorted(items) for _, items in bins] == [[0, 3], [1, 2, 4]]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)), min_size=1)
)
def test_bin_packing_matches_reference_implementation(demands):
    def score(item):
        dimensions = zip(
            demands[item], remaining_capacity, map(sum, zip(*demands)), capacity
        )
        return sum(
            demand * remaining * total / size**3
            for demand, remaining, total, size in dimensions
        )

    capacity = (16, 4, 8)
    unassigned = list(range(len(demands)))
    expected = []
    while unassigned:
        remaining_capacity = capacity
        expected.append([])
        while candidates := [
            item
            for item in unassigned
            if all(
                demand <= remaining
                for demand, remaining in zip(demands[item], remaining_capacity)
            )
        ]:
            expected[-1].append(best_item := max(candidates, key=score))
            unassigned.remove(best_item)
            remaining_capacity = [
                remaining - demand
                for remaining, demand in zip(remaining_capacity, demands[best_item])
            ]
    bins = pack_bins_by_dot_product(np.array(demands), np.array(capacity))
    assert [items for _, items in bins] == expected


def test_packing_preserves_duplicate_rows_and_ignores_extra_columns(spark):
    docs_df = create_docs_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    docs_df = add_conflicting_columns(docs_df, "prompt", "ids", "offset")
    segments = (
        pack_examples(docs_df, WORD_TOKENIZER, end_id=1).orderBy("doc_id").collect()
    )
    actual = [np.frombuffer(segment.ids, "<u4").tolist() for segment in segments]
    assert actual == [[1], *[[*_reference_token_ids("a b"), 1]] * 2]
