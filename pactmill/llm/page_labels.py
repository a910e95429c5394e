"""Quality labels for crawled URLs, derived from their page content."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from pactmill.llm.html_extraction import page_text
from pactmill.llm.labellers import (
    BAD,
    LABELLERS,
    Words,
    apply_labellers,
    build_character_kind_table,
)


def label_pages(pages: DataFrame, min_bad_votes: int = 2) -> DataFrame:
    """Return ``page_id``, ``url`` and an ``is_bad`` label for each page.

    A page is bad if its main text gets at least ``min_bad_votes`` bad votes. The label is null if
    all labellers abstain, as they do on null, empty and very short pages.
    """
    kind_table = build_character_kind_table()

    @F.arrow_udf("boolean")
    def is_bad(markup: pa.Array) -> pa.Array:
        texts = pa.array(map(page_text, markup.to_pylist()), pa.binary())
        votes = np.concatenate(
            [apply_labellers(words, LABELLERS) for words in Words.of(texts, kind_table)]
        )
        return pa.array(
            (votes == BAD).sum(axis=1) >= min_bad_votes, mask=~votes.any(axis=1)
        )

    return limit_arrow_batch_size(pages).select(
        "page_id", "url", is_bad(to_utf8_bytes("html")).alias("is_bad")
    )
