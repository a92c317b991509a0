"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tableloupe.llm.batches import AliasedTable, add_text_columns, as_bytes
from tableloupe.llm.crf import ChainCrf
from tableloupe.llm.page_blocks import Page
from tableloupe.llm.page_features import N_RELATIONS, extract_page_features
from tableloupe.llm.page_layouts import SyntheticLayout
from tableloupe.llm.training import bounded_sample


def train_on_labelled_pages(
    pages: DataFrame, html: str = "html", sample_bytes: int = 16 << 20
) -> ChainCrf:
    """Train a CRF on at most ``sample_bytes`` of pages whose main text is annotated with ``data-main="1"``.

    ``data-main="0"`` excludes a nested element. These attributes are used only as labels, never as features.
    """
    return _fit_crf(_sample_pages(pages, html, sample_bytes))


def train_on_crawl(
    pages: DataFrame,
    html: str = "html",
    sample_bytes: int = 1 << 20,
    n_layouts: int = 1600,
) -> ChainCrf:
    """Train a CRF on ``n_layouts`` synthetic pages built from the prose in ``sample_bytes`` of unlabelled pages."""
    blocks = (
        block
        for page in _sample_pages(pages, html, sample_bytes)
        for block in page.blocks
    )
    # Split long blocks into paragraphs to bound the size of each layout.
    paragraphs = [
        b.text[i : i + 1000]
        for b in blocks
        if not b.link_chars
        for i in range(0, len(b.text), 1000)
    ]
    return _fit_crf(
        Page(SyntheticLayout(paragraphs or ["No prose was found."], seed).html())
        for seed in range(n_layouts)
    )


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Add a ``text`` column containing all page blocks that ``model`` labels as main text, joined by single spaces.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and hidden elements
    are skipped. Null, empty or boilerplate-only pages produce an empty string; malformed or truncated markup is
    parsed on a best-effort basis. Rows are processed independently. ``keep`` lists the input columns to retain and
    defaults to all except ``text``.
    """

    def extract_page(html_bytes: bytes) -> str:
        page = Page(html_bytes.decode(errors="replace"))
        features, relations, _ = extract_page_features(page)
        labels = model.decode(features, relations)
        return " ".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    def extract_batch(cells: pa.Array) -> list:
        return [[extract_page(html_bytes) for html_bytes in as_bytes(cells)]]

    return add_text_columns(pages, html, extract_batch, "text string", keep)


def _sample_pages(pages: DataFrame, html: str, sample_bytes: int) -> Iterable[Page]:
    table = AliasedTable(pages)
    examples = table.frame.select(
        lit(0).alias("label"), table[html].cast("string").alias("text")
    )
    return (
        Page(cell.decode(errors="replace"))
        for cell in as_bytes(bounded_sample(examples, sample_bytes).texts)
    )


def _fit_crf(pages: Iterable[Page]) -> ChainCrf:
    return ChainCrf.fit([extract_page_features(page) for page in pages], N_RELATIONS)
