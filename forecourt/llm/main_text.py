"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Each block is labelled as before the article, part of it, between two of its blocks, or after it.
The linear chain uses neighbouring labels to resolve ambiguous blocks: a short line within the
article is kept, while a long comment after the share buttons is dropped. The model is trained on a
bounded sample, and inference runs within each partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable
from difflib import SequenceMatcher
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from forecourt.llm.chain_crf import ChainModel
from forecourt.llm.page_blocks import Block, leaf_blocks
from forecourt.llm.page_layouts import Layout
from forecourt.llm.texts import map_blocks

_BEFORE, _MAIN, _BETWEEN, _AFTER = _LABELS = range(4)
_SEPARATOR = "\n\n"
_DECODE_BATCH_SIZE = 256
_FILLER = " ".join(["Lorem ipsum dolor sit amet, consectetur adipiscing elit."] * 15)


def _sample_pages(pages: DataFrame, sample_size: int, max_page_bytes: int) -> list:
    """Collect a deterministic sample of distinct pages, ranking only hashes to limit shuffling."""
    hashed_df = pages.filter(octet_length("html") <= max_page_bytes).withColumn(
        "lot", xxhash64("html")
    )
    sampled_hashes = (
        hashed_df.select("lot").distinct().orderBy("lot").limit(sample_size)
    )
    return sorted(
        hashed_df.join(broadcast(sampled_hashes), "lot")
        .distinct()
        .drop("lot")
        .collect()
    )


def _align_labels(blocks: list[Block], article: list[str]) -> list[int]:
    """Label a page's blocks by aligning them with its known main text."""
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], article, autojunk=False
    )
    main_indices = {
        start + offset
        for start, _, size in alignment.get_matching_blocks()
        for offset in range(size)
    }
    first = min(main_indices, default=len(blocks))
    last = max(main_indices, default=0)
    return [
        (
            _MAIN
            if i in main_indices
            else _BEFORE if i < first else _AFTER if i > last else _BETWEEN
        )
        for i in range(len(blocks))
    ]


def _fit(examples: Iterable[tuple[str, list[str]]], layouts: int) -> ChainModel:
    examples = list(examples)
    paragraphs = [
        text for _, article in examples for text in article if text.count(" ") >= 20
    ]
    synthetic_pages = (Layout(paragraphs or [_FILLER], seed) for seed in range(layouts))
    feature_sequences, labels = [], []
    for html, article in [
        *examples,
        *((page.html, page.article) for page in synthetic_pages),
    ]:
        blocks = leaf_blocks(html)
        feature_sequences.append([block.features for block in blocks])
        labels.append(_align_labels(blocks, article))
    return ChainModel.fit(feature_sequences, labels, len(_LABELS))


def _extract_article_blocks(html: str) -> list[str]:
    """Return the longest `<article>`'s block texts, excluding link-only and boilerplate blocks."""
    articles = defaultdict(list)
    for block in leaf_blocks(html):
        element = block.element
        is_content = element.parts <= {"main"} or element.tag == "h1"
        if "article" in element.tags and block.prose and is_content:
            articles[element.nearest("article")].append(block.text)
    return max(articles.values(), key=lambda texts: sum(map(len, texts)), default=[])


def train_from_labels(
    labelled_pages: DataFrame,
    *,
    sample_pages: int = 200,
    page_bytes: int = 1 << 18,
    layouts: int = 600,
) -> ChainModel:
    """Train the model on pages with `html` and main `text` (blocks separated by blank lines).

    Uses at most `sample_pages` distinct pages of up to `page_bytes` each, plus `layouts` synthetic
    pages generated from their paragraphs. Rows with a null in either column are dropped.
    """
    rows = _sample_pages(
        labelled_pages.select("html", "text").dropna(), sample_pages, page_bytes
    )
    return _fit(((html, text.split(_SEPARATOR)) for html, text in rows), layouts)


def train_from_markup(
    pages: DataFrame,
    *,
    sample_pages: int = 100,
    page_bytes: int = 1 << 18,
    layouts: int = 600,
) -> ChainModel:
    """Train the model like `train_from_labels`, but on an unlabelled crawl.

    Labels are derived from the `<article>` elements of the sampled pages. If there are none, the
    model is trained on synthetic pages only.
    """
    rows = _sample_pages(pages.select("html"), sample_pages, page_bytes)
    return _fit(
        (
            (html, article)
            for (html,) in rows
            if (article := _extract_article_blocks(html))
        ),
        layouts,
    )


def predict_main_texts(pages: Iterable[str], model: ChainModel) -> list[str]:
    """Return each page's predicted article blocks, joined by blank lines."""
    texts = []
    for batch in batched(map(leaf_blocks, pages), _DECODE_BATCH_SIZE):
        predictions = model.decode(
            [[block.features for block in blocks] for blocks in batch]
        )
        for blocks, labels in zip(batch, predictions):
            texts.append(
                _SEPARATOR.join(
                    b.text for b, label in zip(blocks, labels) if label == _MAIN
                )
            )
    return texts


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, headline included.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a
    best-effort basis. Each row is processed independently, regardless of its ID or URL.
    """
    html = coalesce(col("html").cast("string"), lit("")).alias("text")
    return map_blocks(
        pages.select(col("page_id").cast("bigint"), col("url").cast("string"), html),
        lambda batch: [
            *batch.columns[:2],
            pa.array(predict_main_texts(batch["text"].to_pylist(), model)),
        ],
        "page_id bigint, url string, text string",
    )
