import random

import pytest

from gridtally.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_words, table, text, words


def brute_force_deduplicate(rows, window_size):
    first_doc_by_ngram, result = {}, []
    for doc_id, content in sorted(rows):
        doc_words, removed_indices = words(content), set()
        for start in range(len(doc_words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(doc_words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_size))
        retained_words = [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]
        result.append(
            (doc_id, len(doc_words), len(removed_indices), " ".join(retained_words))
        )
    return result


def cut(spark, rows, *options):
    result_rows = remove_repeated_passages(table(spark, rows), *options).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words(row.text)))
        for row in result_rows
    ]


def test_matches_full_window_at_all_offset_pairs_and_ignores_shorter_matches(spark):
    rows = []
    for length in (49, 50):
        for first_offset in range(31):
            passage = generate_words((length, first_offset), length)
            for offset in (first_offset, *range(31)):
                filler = generate_words(len(rows), offset + len(rows) % 3)
                rows.append(
                    (len(rows), " ".join(filler[:offset] + passage + filler[offset:]))
                )
    expected = brute_force_deduplicate(rows, 50)
    assert sum(num_removed == 50 for _, _, num_removed, _ in expected) == 31 * 31
    assert_rows_equal(cut(spark, rows), expected)


def test_highly_repetitive_texts_match_brute_force(spark):
    rng = random.Random(2)
    doc_ids = rng.sample(range(-500, 500), 200)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in doc_ids
    ]
    assert_rows_equal(
        cut(spark, rows, 14, DifferenceCover(7, (0, 1, 3))),
        brute_force_deduplicate(rows, 14),
    )


def test_removes_passage_from_many_documents_and_end_of_long_document(spark):
    passage = generate_words("shared", 70)
    rows = [
        (n, " ".join(generate_words(n, n % 40) + passage[n % 25 :]))
        for n in range(24, 900)
    ]
    rows.append((1000, " ".join(generate_words("long", 80_000) + passage)))
    assert_rows_equal(cut(spark, rows), brute_force_deduplicate(rows, 50))


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(spark):
    # The Thue-Morse sequence and its complement collide modulo 2**64 under every odd base.
    sequences = [
        ["ab"[(n.bit_count() + flip) % 2] for n in range(2048)] for flip in (0, 1)
    ]
    rows = [
        (n, " ".join(["head", *sequence, "tail"]))
        for n, sequence in enumerate(sequences)
    ]
    assert_rows_equal(cut(spark, rows), brute_force_deduplicate(rows, 50))


def test_handles_edge_case_rows_and_preserves_original_formatting(spark):
    passage = text("passage", 50)
    unshared_text = text("own", 60)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (1, f" {passage}"),
        (2, f"Head,\n\n{passage}\t tail \n"),
        (2, f"Head,\n\n{passage}\t tail \n"),
        (3, passage.replace(" ", "\n")),
        (4, passage.upper()),
        (5, f"{unshared_text} {unshared_text}"),
        (6, None),
        (7, ""),
    ]
    docs_df = table(spark, rows)
    result_df = remove_repeated_passages(docs_df)
    changed_rows = [(2, "Head,\n\ntail \n", 50, 1, 50)] * 2 + [(3, "", 50, 0, 49)]
    unchanged_rows = [(*row, 0, None, None) for row in rows if row[0] not in (2, 3)]
    spans_df = result_df.selectExpr(
        "doc_id", "text", "n_removed", "inline_outer(spans)"
    )
    assert_rows_equal(spans_df, changed_rows + unchanged_rows)
    assert_rows_equal(result_df.select("document.*"), docs_df)


def test_handles_empty_input(spark):
    assert cut(spark, []) == []


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
