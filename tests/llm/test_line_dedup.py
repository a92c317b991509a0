from collections import defaultdict

import numpy as np
import pytest

from tableloupe.llm.cuckoo import CuckooFilter, FilterFullError
from tableloupe.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows

FOOTER = "All rights reserved by nobody"


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_lines_deduplicated(cleaned_df, input_rows):
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(input_rows),
    )


def test_cuckoo_filter_removes_only_deleted_keys():
    retained_keys, deleted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo_filter = CuckooFilter(
        bytearray(
            CuckooFilter.holding(np.append(retained_keys, deleted_keys)).to_bytes()
        )
    )
    assert (
        cuckoo_filter.contains(deleted_keys).all()
        and cuckoo_filter.contains(absent_keys).mean() < 0.001
    )
    cuckoo_filter.delete(deleted_keys)
    assert (
        cuckoo_filter.contains(retained_keys).all()
        and cuckoo_filter.contains(deleted_keys).mean() < 0.001
    )
    cuckoo_filter.delete(retained_keys)
    assert not any(cuckoo_filter.to_bytes())
    with pytest.raises(FilterFullError):
        CuckooFilter.holding(retained_keys[:10]).insert(deleted_keys[:100])


def test_line_dedup_matches_brute_force(spark, either_plan):
    rows = [(n, f"{prose(n)}\n{FOOTER}\n{'é' * 19}\n{'é' * 20}\n") for n in range(30)]
    rows += [
        (40, f"\x0b {FOOTER.upper()}\r\n{FOOTER}"),
        (31, FOOTER),
        (31, FOOTER),
        (None, FOOTER),
        (32, "É" * 20),
    ]
    rows += [(50, "\n".join([prose(50)] * 3)), (51, prose(50)), *EDGE_CASE_ROWS]
    cleaned_df = drop_repeated_lines(documents(spark, rows))
    assert_lines_deduplicated(cleaned_df, rows)
    assert cleaned_df.columns == [*documents(spark).columns, "n_dropped"]


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    initial_rows = [(n, f"{FOOTER}\n{prose(n % 2)}") for n in range(6)]
    new_rows = [
        (n, "\n".join([FOOTER, *map(prose, range(100, 200))])) for n in range(6, 9)
    ]
    index = LineIndex.empty(spark, n_shards=2).insert(documents(spark, initial_rows))
    index.insert(documents(spark, initial_rows[:2] + new_rows)).save(
        str(tmp_path / "index")
    )
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert_lines_deduplicated(
        index_after_insert.clean(documents(spark, initial_rows + new_rows)),
        initial_rows + new_rows,
    )

    index_after_delete = index_after_insert.delete(
        documents(spark, [initial_rows[5], *new_rows, (None, None), (77, None)])
    )
    assert_lines_deduplicated(
        index_after_delete.clean(documents(spark, initial_rows[:5])), initial_rows[:5]
    )
    assert_rows(
        index_after_delete.counts.select("n_docs", "keeper"), [(5, 4), (3, 4), (2, 3)]
    )
    assert (
        sum(
            np.count_nonzero(np.frombuffer(row.slots, "<u2"))
            for row in index_after_delete.filters.collect()
        )
        == 2
    )


def test_text_column_is_resolved_case_sensitively(spark):
    docs_df = documents(spark, [(n, FOOTER) for n in range(3)]).selectExpr(
        "'other' AS Text", "*"
    )
    assert_rows(
        drop_repeated_lines(docs_df).select("doc_id", "text"),
        [(0, ""), (1, ""), (2, FOOTER)],
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark)).count() == 0
