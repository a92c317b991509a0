import re
from itertools import groupby
from random import Random

import pytest

from tableloupe.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for n in set(map(len, ngram_index)):
            for start in range(len(words) - n + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + n])):
                    hit_positions, matched_ids = (
                        hit_positions | set(range(start, start + n)),
                        matched_ids | item_ids,
                    )
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), len(hit_positions), spans, sorted(
            matched_ids - {None}
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def assert_overlap(spark, rows, items, **options):
    actual = benchmark_overlap(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **options
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.spans], *row[4:]) for row in actual
    ]
    assert_rows(actual, reference_overlap(rows, items))


def test_overlap_matches_reference_for_injected_passages_and_edge_cases(
    spark, either_plan
):
    words = prose(1, 40).split()
    items = [
        (1, prose(1, 40)),
        (1, prose(1, 40)),
        (10, " ".join(words[5:25])),
        (2, "Short, item!"),
    ]
    items += [
        (3, None),
        (4, "?"),
        (None, "日本語"),
        (5, "la " * 14),
        (6, prose(9100, 30)),
    ]
    rows = [
        (n, f"{prose(100 + n)} {'-'.join(words[:n]).upper()} z") for n in range(10, 40)
    ]
    rows += [
        (50, "la " * 700),
        (51, "short item " + "x " * 38),
        (52, "short item " + "x " * 39),
    ]
    rows += [(53, "short"), (54, "item")]
    assert_overlap(spark, [*rows, rows[9], (None, rows[9][1]), *EDGE_CASE_ROWS], items)


@pytest.mark.parametrize("gram_words", [2, 7, 13])
def test_overlap_on_repetitive_text_is_independent_of_ngram_size(spark, gram_words):
    rng = Random(gram_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(8, 60))) for _ in range(90)]
    assert_overlap(
        spark,
        list(enumerate(texts[:70])),
        list(enumerate(texts[70:])),
        gram_words=gram_words,
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark, [(1, prose(1)), (1, prose(2)), (None, prose(1)), *EDGE_CASE_ROWS]
    )
    clean_df = drop_contaminated(
        docs_df, documents(spark, [(1, prose(1, 20))], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, prose(2)), *EDGE_CASE_ROWS])


def test_overlap_handles_empty_inputs(spark):
    assert_overlap(spark, [(1, prose(1))], [])
    assert_overlap(spark, [], [(1, prose(1))])
