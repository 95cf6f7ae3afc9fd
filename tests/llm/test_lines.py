from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from sessionveil.llm import queries
from sessionveil.llm.lines import remove_aligned_blocks
from sessionveil.llm.patience import _find_matches, find_common_blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_sentence,
    read_arrow_table,
    split_words,
)


def _text_from_line_ids(*lines):
    """Join lines into a text, expanding each integer ID to a distinct line of ~70 characters."""
    return "\n".join(
        random_sentence(line, 12) if isinstance(line, int) else line for line in lines
    )


@given(
    st.lists(st.integers(0, 6), max_size=25), st.lists(st.integers(0, 6), max_size=25)
)
def test_alignment_is_common_subsequence(old, new):
    matches = _find_matches(old, new)
    assert all(old[old_index] == new[new_index] for old_index, new_index in matches)
    assert all(a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:]))


@given(st.permutations(range(9)))
def test_alignment_of_distinct_items_is_longest_common_subsequence(new):
    subsequence_lengths = []
    for i, item in enumerate(new):
        subsequence_lengths.append(
            1
            + max(
                (subsequence_lengths[j] for j in range(i) if new[j] < item), default=0
            )
        )
    assert len(_find_matches(range(9), new)) == max(subsequence_lengths)


def test_repeated_items_align_between_unique_anchors():
    assert find_common_blocks("xA--B-Cy", "zA--BqCw") == [range(1, 5), range(6, 7)]


def test_removes_common_blocks_from_later_document(spark):
    texts = [
        _text_from_line_ids(1, 2, "}", "", 3, 4),
        _text_from_line_ids(10, 2, "}", "", 3, 11, "}"),
        _text_from_line_ids(3, 4, 1, 12),
        _text_from_line_ids(1, 13, 11),
        _text_from_line_ids(14, "}", 15),
        _text_from_line_ids(1, 2, "}", "", 3, 4),
    ]
    actual = collect_by_id(remove_aligned_blocks(create_docs_df(spark, texts)))
    expected = [
        texts[0],
        _text_from_line_ids(10, 11, "}"),
        _text_from_line_ids(1, 12),
        _text_from_line_ids(13),
        texts[4],
        "",
    ]
    assert [actual[i].text for i in range(6)] == expected
    assert [actual[i].overlaps for i in range(6)] == [[], [0], [0], [0, 1], [], [0]]
    assert (actual[1].n_lines, actual[1].removed_lines) == (7, [1, 2, 3, 4])


def test_deduplicates_large_groups_and_single_boilerplate_line(spark):
    duplicates = [_text_from_line_ids(1, 2, 100 + i) for i in range(30)] + [
        _text_from_line_ids(3)
    ] * 30
    boilerplate = [_text_from_line_ids(200 + i, 4, 300 + i) for i in range(30)]
    actual = collect_by_id(
        remove_aligned_blocks(create_docs_df(spark, duplicates + boilerplate))
    )
    expected = [
        duplicates[0],
        *(_text_from_line_ids(100 + i) for i in range(1, 30)),
        _text_from_line_ids(3),
        *[""] * 29,
    ]
    expected += [
        boilerplate[0],
        *(_text_from_line_ids(200 + i, 300 + i) for i in range(1, 30)),
    ]
    assert [actual[i].text for i in range(90)] == expected


def test_removes_frequent_long_line_but_keeps_short_line(spark):
    passage = random_sentence(1, 60)
    unique_lines = [
        (random_sentence(100 + i, 50), random_sentence(300 + i, 50)) for i in range(100)
    ]
    texts = [_text_from_line_ids(head, passage, tail) for head, tail in unique_lines]
    short_line_texts = [
        _text_from_line_ids(500 + i, "Back to top", 700 + i) for i in range(100)
    ]
    actual = collect_by_id(
        remove_aligned_blocks(create_docs_df(spark, texts + short_line_texts))
    )
    expected = [
        texts[0],
        *(_text_from_line_ids(*lines) for lines in unique_lines[1:]),
        *short_line_texts,
    ]
    assert [actual[i].text for i in range(200)] == expected
    assert all(actual[i].overlaps == [0] for i in range(1, 100))


def test_removes_block_of_short_lines_first_seen_in_different_documents(spark):
    first_line, second_line = "u" * 30, "l" * 30
    texts = [
        _text_from_line_ids(1, first_line),
        *(
            _text_from_line_ids(100 + i, first_line, second_line, 300 + i)
            for i in range(100)
        ),
    ]
    actual = collect_by_id(remove_aligned_blocks(create_docs_df(spark, texts)))
    expected = [
        *texts[:2],
        *(_text_from_line_ids(100 + i, 300 + i) for i in range(1, 100)),
    ]
    assert [actual[i].text for i in range(101)] == expected


def test_removes_entire_duplicate_when_lines_first_appear_in_different_order(spark):
    texts = [
        _text_from_line_ids(1, 2, 3),
        _text_from_line_ids(2, 3, 1),
        _text_from_line_ids(2, 3, 1),
    ]
    # Every adjacent line pair also appears earlier, so only a full-text match finds the original.
    texts += [
        _text_from_line_ids(6, 7, 5, 6, 4, 5),
        _text_from_line_ids(4, 5, 6, 7),
        _text_from_line_ids(4, 5, 6, 7),
    ]
    # These texts differ, so only a match on adjacent lines finds the original.
    texts += [
        _text_from_line_ids(11, 12, 13),
        _text_from_line_ids(20, 12, 13, 11),
        _text_from_line_ids(21, 12, 13, 11),
    ]
    actual = collect_by_id(remove_aligned_blocks(create_docs_df(spark, texts)))
    assert [actual[i].text for i in (1, 2, 5, 8)] == [
        _text_from_line_ids(1),
        "",
        "",
        _text_from_line_ids(21),
    ]
    assert actual[2].overlaps == [0, 1]


def test_removes_block_of_short_lines_when_its_parts_first_appear_separately(spark):
    a, b, c, d = (letter * 20 for letter in "abcd")
    parts = [
        a,
        b,
        c,
        d,
        _text_from_line_ids(a, b),
        _text_from_line_ids(b, "", c),
        _text_from_line_ids(c, d),
    ]
    texts = [
        *parts,
        *(_text_from_line_ids(100 + i, a, b, "", c, d, 200 + i) for i in range(2)),
    ]
    actual = collect_by_id(remove_aligned_blocks(create_docs_df(spark, texts)))
    assert [actual[i].text for i in range(9)] == [
        *texts[:8],
        _text_from_line_ids(101, 201),
    ]
    assert actual[8].overlaps == [7]


def test_long_document_with_many_candidates_scales_with_line_count(spark):
    """Aligning the full texts of every candidate pair would take a billion steps."""
    lines = [f"{i} {'x' * 50}" for i in range(20_000)]
    brace_texts = [f"a{i}\n}}\nb{i}" for i in range(20_000)]
    texts = [
        _text_from_line_ids("}", *(f"{line}!" for line in lines)),
        *lines,
        _text_from_line_ids("own", *lines),
        *brace_texts,
    ]
    actual = collect_by_id(
        remove_aligned_blocks(
            create_docs_df(spark, [*texts, *(f"{line}!" for line in lines)])
        )
    )
    assert [actual[i].text for i in range(len(texts))] == [
        *texts[:20_001],
        "own",
        *brace_texts,
    ]
    assert actual[20_001].overlaps == list(range(1, 20_001))
    assert {actual[i].text for i in range(len(texts), len(actual))} == {""}


def test_query_closely_matches_all_pairs_alignment(spark, generated):
    def get_nonblank_lengths(lines, indices):
        return {i: len(lines[i]) for i in indices if split_words(lines[i])}

    actual = collect_by_id(queries.aligned_line_removal(spark, generated.path))
    lines_by_doc_id = {}
    doc_ids_by_line = defaultdict(set)
    expected_removals = set()
    actual_removals = set()
    for doc in sorted(
        read_arrow_table(generated.path).to_pylist(), key=lambda doc: doc["doc_id"]
    ):
        doc_id, lines = doc["doc_id"], (doc["text"] or "").split("\n")
        for earlier_id in set().union(
            *(doc_ids_by_line[line] for line in lines if split_words(line))
        ):
            for block in find_common_blocks(lines_by_doc_id[earlier_id], lines):
                if sum(get_nonblank_lengths(lines, block).values()) >= 50:
                    expected_removals.update(
                        (doc_id, i) for i in get_nonblank_lengths(lines, block)
                    )
        removed = get_nonblank_lengths(lines, actual[doc_id].removed_lines)
        assert all(doc_ids_by_line[lines[i]] for i in removed)
        actual_removals.update((doc_id, i) for i in removed)
        lines_by_doc_id[doc_id] = lines
        for line in lines:
            doc_ids_by_line[line].add(doc_id)
    assert (
        len(actual_removals & expected_removals)
        >= 0.96 * max(len(expected_removals), len(actual_removals))
        > 0
    )


def test_handles_edge_case_rows(spark):
    long_text = _text_from_line_ids(*(f"line {i}" for i in range(60_000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, _text_from_line_ids(1)),
        (50, _text_from_line_ids(1, 2)),
        (50, _text_from_line_ids(1, 3)),
    ]
    later_rows = [
        (51, _text_from_line_ids(1, 4)),
        (51, _text_from_line_ids(1, 4)),
        (61, f"new\n{long_text}"),
    ]
    result_df = remove_aligned_blocks(
        create_docs_df(spark, [*rows, (60, long_text), *later_rows])
    )
    result_df = result_df.select("doc_id", "text")
    expected = [
        *rows,
        (60, long_text),
        (51, _text_from_line_ids(4)),
        (51, _text_from_line_ids(4)),
        (61, "new"),
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
