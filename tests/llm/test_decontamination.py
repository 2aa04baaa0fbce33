import random

import pytest

from gridtally.llm.decontamination import find_contamination, drop_contaminated
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_words, shingles, table, text

ITEMS_SCHEMA = "item_id long, text string"


def found(spark, docs, items, **options):
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), **options
    )
    return result_df.select("doc_id", "item_id", "item_shingles", "shared_shingles")


@pytest.mark.parametrize("options", [{}, {"block_bytes": 8000}, {"percent": 50}])
def test_matches_brute_force_across_item_sizes(spark, options):
    rng = random.Random(3)
    sizes = [5, 6, 9, 12, 13, 20, 21, 36, 37, 68, 150, 400] * 3
    items = [(n, text(("item", n), size)) for n, size in enumerate(sizes)]
    docs = []
    for doc_id in range(400):
        excerpt = rng.choice(items)[1].split()
        excerpt = excerpt[: round(len(excerpt) * rng.uniform(0.6, 1.1))]
        excerpt.insert(rng.randrange(len(excerpt) * 2), text(doc_id, 200))
        docs.append((doc_id, " ".join(generate_words(-doc_id, 50) + excerpt)))
    percent = options.get("percent", 80)
    item_shingle_sets = [(item_id, shingles(content)) for item_id, content in items]
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(content)) for doc_id, content in docs
        )
        for item_id, item_shingles in item_shingle_sets
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    assert 80 < len(expected) < 380
    assert_rows_equal(found(spark, docs, items, **options), expected)


def test_handles_edge_case_rows_and_long_document(spark):
    item_words = generate_words("item", 14)
    item_text = " ".join(item_words)
    items = [
        (1, item_text),
        (1, item_text),
        (2, None),
        (3, " "),
        (4, "two words"),
        (None, text(0, 5)),
    ]
    contaminated = [
        (1, f"{text('long', 80_000)}\n{item_text.upper()}"),
        (2, " ".join(item_words[:12])),
        (2, " ".join(item_words[:12])),
        (3, "Two words"),
        (None, text(0, 6)),
    ]
    clean = [
        (2, " ".join(item_words[:11])),
        (5, "just two words"),
        (6, None),
        (7, ""),
        (None, "x"),
    ]
    expected = [
        (1, 1, 10, 10),
        (2, 1, 10, 8),
        (2, 1, 10, 8),
        (3, 4, 1, 1),
        (None, None, 1, 1),
    ]
    assert_rows_equal(found(spark, contaminated + clean, items), expected)
    decontaminated_df = drop_contaminated(
        table(spark, contaminated + clean), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(decontaminated_df, table(spark, clean))


def test_indexes_one_item_block_at_a_time(spark, capsys):
    rows = [(n, text(n, 20)) for n in range(12)]
    result_df = found(spark, rows, rows, block_bytes=600)
    result_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert_rows_equal(result_df, [(n, n, 16, 16) for n in range(12)])


def test_empty_tables(spark):
    rows = [(1, text(1, 20))]
    assert found(spark, [], rows).collect() == found(spark, rows, []).collect() == []
