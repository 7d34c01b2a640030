"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_repetitive_texts,
    random_text,
)
from troylake.llm.substring_dedup import maximal_repeats, remove_later_repeats
from troylake.llm.suffix_array import EnhancedSuffixArray
from troylake.llm.suffix_array_dedup import remove_repeats, repeat_groups
from troylake.llm.text import WORD_PATTERN


def as_bytes(texts):
    return [(text or "").encode() for text in texts]


def as_words(texts):
    return [tuple(re.findall(WORD_PATTERN, text or "")) for text in texts]


def brute_force_repeats(texts: Sequence[Sequence], window_size: int, keep_first: bool):
    """Yield each text's length, removed spans and retained bytes or words."""
    windows_by_text = [
        [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    window_counts = Counter(window for windows in windows_by_text for window in windows)
    seen = set()
    for text, windows in zip(texts, windows_by_text):
        removal_mask = [False] * len(text)
        for start, window in enumerate(windows):
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = [
            unit for unit, is_removed in zip(text, removal_mask) if not is_removed
        ]
        yield len(text), [(run[0], run[-1] + 1) for run in runs], retained


PASSAGE = random_text(0, 120)
REALISTIC_TEXTS = [
    random_text(1, 300),
    None,
    "",
    " \t\r\n",
    f"{random_text(2, 50)} {PASSAGE} {random_text(3, 50)}",
    f"{PASSAGE}\n\n{random_text(4, 20)} {PASSAGE}",
    PASSAGE.replace(" ", " \t"),
    PASSAGE.upper(),
    PASSAGE.replace(" ", "\N{NO-BREAK SPACE}"),
    *[random_text(5, 200, "éß語🙂a")] * 3,
    *[random_text(6, 200)[:399]] * 2,
    *[random_text(7, 200)[:400]] * 2,
    *[random_text(8, 19)] * 2,
    *[random_text(9, 20)] * 2,
    # Adjacent slices of the first text: a 400-byte match would have to cross a document boundary.
    random_text(1, 300)[:300],
    random_text(1, 300)[300:600],
    "z" * 400,
    "y" * 401,
    "ha " * 21,
    "na ne " * 3000,
    f"{random_text(10, 60_000)} {PASSAGE}",
]


@pytest.mark.parametrize(
    ("texts", "size", "bound"),
    [
        (REALISTIC_TEXTS, 400, 2048),
        (make_repetitive_texts(1, ["a", "b", "ab", "é", "abbabaab"], 150, 20), 12, 2),
        (make_repetitive_texts(2, "abcdefghijklmnopqrstuvwxyz", 8, 6), 1, 2),
        ([], 400, 2048),
    ],
    ids=["realistic", "crowded", "single bytes", "empty"],
)
def test_byte_dedup_removes_all_occurrences(strained, texts, size, bound):
    result_df = remove_repeats(make_documents(strained, texts), size, bound)
    expected = brute_force_repeats(as_bytes(texts), size, keep_first=False)
    assert collect_by_doc_id(result_df, "n_bytes", "spans", "kept") == [
        (*head, bytes(retained)) for *head, retained in expected
    ]


@pytest.mark.parametrize(
    ("texts", "size", "bound"),
    [
        (REALISTIC_TEXTS, 20, 8192),
        (
            make_repetitive_texts(3, ["a", "b", "ab", "a b b a b a a b"], 150, 14, " "),
            7,
            4,
        ),
        (make_repetitive_texts(4, "abcdefghijklmnopqrstuvwxyz", 8, 6, " "), 1, 8192),
        ([], 20, 8192),
    ],
    ids=["realistic", "crowded", "single words", "empty"],
)
def test_word_dedup_keeps_only_first_occurrence(strained, texts, size, bound):
    result_df = remove_later_repeats(make_documents(strained, texts), size, bound)
    expected = [
        (*head, " ".join(retained))
        for *head, retained in brute_force_repeats(as_words(texts), size, True)
    ]
    assert collect_by_doc_id(result_df, "n_words", "spans", "text") == expected


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab\0", min_size=2, max_size=9), st.booleans(), max_size=5)
)
def test_suffix_array_maximal_repeats_match_brute_force(is_duplicated):
    texts = list(is_duplicated)
    contexts = defaultdict(list)
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for copy_index in range(1 + is_duplicated[text]):
            padded = [(text_index, copy_index), *text, (text_index, copy_index)]
            for start in range(len(text)):
                for end in range(start + 2, len(text) + 1):
                    contexts[text[start:end]].append((padded[start], padded[end + 1]))
                    occurrences[text[start:end]].add((text_index, start))
    expected_repeats = [
        substring
        for substring, neighbours in contexts.items()
        if all(len({*side}) > 1 for side in zip(*neighbours))
    ]

    duplicate_flags = np.array(list(is_duplicated.values()), bool)
    suffix_array = EnhancedSuffixArray(
        pa.array(as_bytes(texts), pa.binary()), duplicate_flags, 2
    )
    suffixes = list(zip(suffix_array.segment.tolist(), suffix_array.offset.tolist()))
    actual = {
        texts[suffix_array.segment[first]][suffix_array.offset[first] :][:length]: set(
            suffixes[first:end]
        )
        for length, first, end in suffix_array.maximal_repeats()
    }
    assert actual == {
        substring: occurrences[substring] for substring in expected_repeats
    }


def find_occurrences(texts, repeat):
    positions = (
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    )
    return [
        (doc_id, start)
        for doc_id, start in positions
        if texts[doc_id][start : start + len(repeat)] == repeat
    ]


OVERLAPPING_TEXTS = [
    f"{random_text(seed % 5, 9)} {PASSAGE[: 150 + 30 * seed]}"
    for seed in (0, 1, 2, 3, 3, 6, 7)
]


@pytest.mark.parametrize(
    ("listing", "size", "units"),
    [(repeat_groups, 60, as_bytes), (maximal_repeats, 10, as_words)],
)
def test_lists_maximal_repeats_with_all_occurrences(spark, listing, size, units):
    quoted = random_text(20, 400)
    texts = [*OVERLAPPING_TEXTS, quoted, f"> {quoted} <", f"{quoted}\n~"]
    groups = defaultdict(list)
    for row in listing(make_documents(spark, texts), size).collect():
        groups[tuple(row.first), row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )

    texts = units(texts)
    assert [key[1:] for key in groups if key[0][0] >= len(OVERLAPPING_TEXTS)] == [
        (len(texts[-3]), 3)
    ]
    assert max(map(len, groups.values())) == len(OVERLAPPING_TEXTS)
    for ((doc_id, start), length, count), occurrences in groups.items():
        expected = find_occurrences(texts, texts[doc_id][start : start + length])
        assert (sorted(occurrences), count, (doc_id, start)) == (
            expected,
            len(expected),
            expected[0],
        )
