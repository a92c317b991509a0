"""SentencePiece encoding and decoding, with sampling of distinct segmentations for subword regularization."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from tableloupe.llm.arrays import Texts, lengths_to_offsets
from tableloupe.llm.batches import AliasedTable, split_batches
from tableloupe.llm.piece_lattice import Lattice, Vocabulary

_SLICE_BYTES = 3 << 19
_SAMPLES_SCHEMA = "sample_no int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def load_vocabulary(model_file: str | None = None, alpha: float = 0.5) -> Vocabulary:
    """The pieces of a SentencePiece model with byte fallback; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    A segmentation's weight is the product of its pieces' probabilities, each to the power ``alpha``. A BPE model has
    ranks instead of probabilities, so there a piece's probability follows from its rank by Zipf's law.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot spell every text"
        )

    ids = range(model.get_piece_size())
    surfaces = [
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
    ]
    for piece_id in ids:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            surfaces[piece_id] = b""
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf / zipf.sum())
    return Vocabulary.build(surfaces, alpha * scores, byte_ids)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    k: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` segmentations of each full text without replacement, or all of them if fewer exist.

    Returns one row per sample: ``doc_id`` (the ``key``), ``sample_no`` (1-based), ``ids``, ``log_probability``,
    ``log_inclusion`` and ``round_trip`` (whether the ids decode to the original text). Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates of sums over all segmentations.

    Sampling is deterministic given the text, key and ``seed``, so task retries and duplicate rows produce the same
    samples. Null keys are treated like any other key. Texts are not normalized. A null or empty text produces one
    sample with no ids. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    aliased = AliasedTable(docs)
    keyed_df = aliased.frame.select(
        aliased[key].alias("doc_id"),
        xxhash64(lit(seed), aliased[key]).alias("seed"),
        coalesce(aliased[text].cast("string"), lit("")).alias("text"),
    )
    column_names = [
        "doc_id",
        *(field.split()[0] for field in _SAMPLES_SCHEMA.split(", ")),
    ]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            texts = batch["text"].cast(pa.large_binary())
            prefixed_texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, b" "),
            )
            seeds = batch["seed"].to_numpy().view(np.uint64)
            samples, thresholds = Lattice(Texts.of(prefixed_texts), vocabulary).sample(
                seeds, k
            )
            for sample_no, (row_ids, ids, log_probabilities) in enumerate(samples, 1):
                columns = [
                    batch["doc_id"].take(row_ids),
                    np.full(len(ids), sample_no, np.int32),
                    ids,
                    log_probabilities,
                ]
                columns.append(
                    _log_inclusion_probability(log_probabilities - thresholds[row_ids])
                )
                columns.append(
                    pc.equal(_spelled(ids, vocabulary), prefixed_texts.take(row_ids))
                )
                yield pa.record_batch(columns, names=column_names)
            pa.default_memory_pool().release_unused()

    return keyed_df.mapInArrow(
        encode, f"doc_id {keyed_df.dtypes[0][1]}, {_SAMPLES_SCHEMA}"
    )


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the piece ``ids`` into the column ``text``, replacing any existing column of that name.

    A null array decodes to null. Control pieces and null or unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in _spelled(id_lists, vocabulary).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    aliased = AliasedTable(df)
    return aliased.restore(aliased.frame, {text: decode(aliased[ids])})


def _spelled(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, keeping the leading space added during encoding."""
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    texts = Texts.of(
        vocabulary.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.surfaces)))
        )
    )
    return texts.cut(
        texts.offsets.take(
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
    )


def _log_inclusion_probability(margins: np.ndarray) -> np.ndarray:
    """Return log P(log probability + Gumbel noise > threshold), where ``margins`` is log probability - threshold."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )
