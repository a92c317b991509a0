import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableloupe.llm.bpe import WordEncoder
from tableloupe.llm.token_store import TokenStore
from tableloupe.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, table

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x1c.,'!|aZéàíßÀ×1日",
    "  ",
    "'s",
    "ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = WordEncoder(read_tokenizer_definition(name), end_id=7)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize("size, n_ids", [(1, 1), (256, 2), (3000, 256), (3000, 700)])
def test_wavelet_matrix_queries_match_source_array(size, n_ids):
    ids = np.random.default_rng(0).integers(0, n_ids, size) * 71
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token_id in (ids[0], ids[-1], ids.max(), 5):
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id, size // 2) == (ids[: size // 2] == token_id).sum()


def test_round_trip_and_lookups(spark, tmp_path):
    rows = [(n * 7 % 60, prose(n)) for n in range(60)] + EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    TokenStore.write(
        documents(spark, rows), str(tmp_path / "store"), shard_text_bytes=1000
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    stored_rows = store.documents().orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert_rows(zip((row.doc_id for row in stored_rows), ids), expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, ids))
    ).tolist()
    assert len(list(tmp_path.glob("store/shards/*.parquet"))) > 15

    corpus = np.concatenate(ids).tolist()
    doc_id_by_pos = [row.doc_id for row in stored_rows for _ in range(row.n_tokens)]
    assert_rows(
        store.counts([0, 13, 50_000]),
        [(token, corpus.count(token)) for token in (0, 13, 50_000)],
    )
    assert_rows(
        store.occurrences([13]),
        [
            (13, pos, doc_id_by_pos[pos])
            for pos, token in enumerate(corpus)
            if token == 13
        ],
    )
    valid_positions = [0, len(corpus) - 1, *range(1, 9000, 97)]
    positions_df = table(
        spark,
        "position long",
        [(pos,) for pos in (*valid_positions, 0, -1, None, len(corpus))],
    )
    assert_rows(
        store.tokens_at(positions_df), [(pos, corpus[pos]) for pos in valid_positions]
    )


def test_write_does_not_overwrite_existing_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark), str(tmp_path / "store")).documents().count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(documents(spark), str(tmp_path / "store"))
