"""Tests that substring deduplication keeps each span's first occurrence and preserves other text."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from loanlens.llm.queries import texts_without_repeats
from loanlens.llm.substring_dedup import remove_repeated_spans, split_sentences
from loanlens.sources.tables import read_table
from tests.helpers import collect_by_key
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text


def duplicate_span_length(sentences, duplicate_indices, index):
    first = last = index
    while first - 1 in duplicate_indices:
        first -= 1
    while last + 1 in duplicate_indices:
        last += 1
    return len("".join(sentences[first : last + 1]))


def brute_force_dedup(rows, min_chars):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        sentences, duplicate_indices = split_sentences(text or ""), set()
        for start in range(len(sentences)):
            for end in range(start + 1, min(start + 3, len(sentences)) + 1):
                ngram = tuple(
                    " ".join(sentence.split()) for sentence in sentences[start:end]
                )
                if len(ngram) == 3 or len("".join(ngram)) >= 128:
                    duplicate_indices |= (
                        set(range(start, end)) if ngram in seen else set()
                    )
                    seen.add(ngram)
        duplicate_indices = {
            i
            for i in duplicate_indices
            if duplicate_span_length(sentences, duplicate_indices, i) >= min_chars
        }
        deduped_text = "".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
        cleaned[doc_id, text] = (
            doc_id,
            deduped_text,
            len(duplicate_indices),
            len(text or "") - len(deduped_text),
        )
    return Counter(cleaned[row] for row in rows)


@given(st.text('ab .!\n\t。"', max_size=30))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    text = 'Pi is 3.14 or so. "Is it?!" Yes\n\nはい。終'
    assert split_sentences(text) == [
        "Pi is 3.14 or so. ",
        '"Is it?!" ',
        "Yes\n\n",
        "はい。",
        "終",
    ]


def test_removes_repeated_passages(spark):
    passage = generate_text(10, 60) + "end.\n"
    notice = "All rights reserved. Do not copy. Thanks.\n"
    cjk_text = "".join(f"这是第{number}个句子。" for number in range(15))
    unique_texts = [generate_text(20 + i, 40) + "done.\n" for i in range(4)]
    rows = [
        (1, unique_texts[0] + passage + cjk_text + notice),
        (2, unique_texts[1] + passage.replace(" ", "  ") + unique_texts[2]),
        (3, cjk_text + unique_texts[3] + notice),
        (4, "All rights reserved. Do not copy. Please.\n"),
    ]
    result = collect_by_key(
        remove_repeated_spans(make_documents_df(spark, rows), min_chars=0), "doc_id"
    )
    expected = [
        rows[0][1],
        unique_texts[1] + unique_texts[2],
        unique_texts[3],
        rows[3][1],
    ]
    assert [result[doc_id].text for doc_id, _ in rows] == expected
    default_result = collect_by_key(
        remove_repeated_spans(make_documents_df(spark, rows)), "doc_id"
    )
    assert (default_result[2].text, default_result[3].text) == (
        expected[1],
        unique_texts[3] + notice,
    )


def test_removes_long_duplicates_with_fewer_than_three_full_sentences(spark):
    # The sentences are synthetic test data.
    a, b, c, d, e, f = (
        " ".join(f"{letter}{n}x" for n in range(20)) + ". " for letter in "abcdef"
    )
    long_sentence = "word " * 60 + "end. "
    cjk_sentence = "很长的句子" * 30 + "。"
    rows = [
        (1, a + b + c + long_sentence + d + e + cjk_sentence + f),
        (2, "Pasted in the middle of " + a + b + c + "a sentence."),
        (3, "One. " + long_sentence + "Two."),
        (4, "Three. " + d + e + "Four. " + cjk_sentence),
        (5, "Five. " + f + "Six."),
    ]
    result = collect_by_key(
        remove_repeated_spans(make_documents_df(spark, rows)), "doc_id"
    )
    assert [result[doc_id][1:3] for doc_id, _ in rows] == [
        (rows[0][1], 0),
        ("Pasted in the middle of " + a + "a sentence.", 2),
        ("One. Two.", 1),
        ("Three. Four. ", 3),
        (rows[4][1], 0),
    ]


def test_handles_edge_cases_skewed_duplicates_and_repeats_within_document(spark):
    passage = generate_text(12, 40) + "end.\n"
    skewed_rows = [
        (i, generate_text(100 + i, 9) + "\n" + passage) for i in range(1, 400)
    ]
    rows = [*EDGE_CASE_ROWS, (0, passage * 3), *skewed_rows]
    result = remove_repeated_spans(make_documents_df(spark, rows), min_chars=0)
    assert Counter(result.collect()) == brute_force_dedup(rows, 0)
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = [doc[:2] for doc in read_table(spark, small_dir, "documents").collect()]
    assert Counter(
        texts_without_repeats(spark, small_dir).collect()
    ) == brute_force_dedup(rows, 100)
