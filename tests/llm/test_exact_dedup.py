import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_repetitive_texts,
    random_text,
    table,
)
from troylake.llm.exact_dedup import find_exact_duplicates

LONG_TEXT = random_text(1, 3000)
EDGE_CASE_TEXTS = ["Ab", "aB", "ab ", None, "", "É", "é", "a\0", "a"]
EDGE_CASE_TEXTS += [LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT[:-1], LONG_TEXT[:4096]]


@pytest.mark.parametrize(
    ("texts", "options"),
    [
        (EDGE_CASE_TEXTS, {}),
        (
            make_repetitive_texts(1, ["ab", "BA"], 200, 4) + ["abab"] * 100,
            {"block_bytes": 2, "hot_copies": 20},
        ),
        ([], {}),
    ],
    ids=["odd", "hot blocks", "empty"],
)
def test_groups_identical_texts_ignoring_ascii_case(strained, texts, options):
    result_df = find_exact_duplicates(make_documents(strained, texts), **options)
    normalized_texts = [(text or "").encode().lower() for text in texts]
    groups = [
        [doc_id for doc_id, other in enumerate(normalized_texts) if other == text]
        for text in normalized_texts
    ]
    expected = [
        (group[-1], len(group), doc_id == group[-1])
        for doc_id, group in enumerate(groups)
    ]
    assert collect_by_doc_id(result_df, "keep_id", "group_size", "kept") == expected
    assert len(set(collect_by_doc_id(result_df, "identity"))) == len(
        set(normalized_texts)
    )


def test_duplicate_ids_resolve_to_max_text(spark):
    docs = table(
        spark, [(0, "a"), (0, "b"), (1, "b"), (2, "a")], "doc_id int, text string"
    )
    assert collect_by_doc_id(find_exact_duplicates(docs), "keep_id") == [1, 1, 2]
