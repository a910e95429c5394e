"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article.
Sites build their pages from a few templates, so each page votes for the path of its best
container, and a host's winning paths are then used to extract all of its pages.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from pactmill.llm.html_outline import Outline
from pactmill.llm.urls import url_host
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import top_n_per_group
from pactmill.sources.scratch import stage

_TEXT_SCHEMA = (
    "page_id long, url string, text string, container_path string, by_consensus boolean"
)


def select_consensus_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 3
) -> DataFrame:
    """Return the ``winning_paths`` keys per ``host``, ordered by votes descending, then by key.

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a host has at most
    ``1 / min_share`` winning paths. Each row counts as one vote unless it has no host or no prose.
    """

    def select_best_paths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_containers = [
                _parse_outline(markup).best() for markup in batch["html"].to_pylist()
            ]
            keys = pa.array(
                [container and container.key for container in best_containers],
                pa.int64(),
            )
            yield pa.record_batch({"host": batch["host"], "path": keys}).drop_null()

    pages_with_host = (
        _select_pages_with_host(pages).where("host != ''").select("host", "html")
    )
    page_paths = pages_with_host.mapInArrow(
        select_best_paths, "host string, path bigint"
    )
    vote_counts = stage(
        page_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    order_by = [F.desc("votes"), "path"]
    top_paths = top_n_per_group(
        vote_counts, ["host"], order_by, int(1 / min_share), "rank"
    )
    consensus_paths = top_paths.join(host_totals, "host").where(
        F.col("votes") >= F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "path")))
    return consensus_paths.groupBy("host").agg(ranked["path"].alias("winning_paths"))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, its ``container_path`` and ``by_consensus``.

    ``host_paths`` is the output of ``select_consensus_paths``, computed from ``pages`` by default.
    A page with none of its host's paths falls back to its own best path. Boilerplate such as menus,
    adverts, forms and comments is removed, entities are decoded and blocks are joined by single spaces.

    Every input row produces a result, including duplicates and rows with null ids or URLs. The text
    is empty if the HTML is null, empty or entirely boilerplate.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = map(_parse_outline, batch["html"].to_pylist())
            texts, paths, by_consensus = zip(
                *map(_extract_page_text, outlines, batch["winning_paths"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(texts, pa.string()),
                    "container_path": pa.array(paths, pa.string()),
                    "by_consensus": pa.array(by_consensus, pa.bool_()),
                }
            )

    host_paths = stage(
        select_consensus_paths(pages) if host_paths is None else host_paths
    )
    return skew_join(
        _select_pages_with_host(pages), host_paths, ["host"], "left"
    ).mapInArrow(extract, _TEXT_SCHEMA)


def page_text(markup: bytes) -> str:
    """Extract the main text of a single page without host consensus, for use inside a task."""
    return _extract_page_text(_parse_outline(markup), ())[0]


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    columns = (
        F.col("page_id").cast("bigint"),
        "url",
        url_host("url"),
        to_utf8_bytes("html"),
    )
    return (
        limit_arrow_batch_size(pages)
        .select(*columns)
        .toDF("page_id", "url", "host", "html")
    )


def _parse_outline(markup: bytes) -> Outline:
    return Outline(markup.decode(errors="replace"))


def _extract_page_text(
    outline: Outline, winning_paths: Sequence[int] | None
) -> tuple[str, str | None, bool]:
    """Extract text from the first non-empty winning path, falling back to the page's best path."""
    winning_paths = winning_paths or ()
    best_container = outline.best()
    for key in [*winning_paths, best_container and best_container.key]:
        containers = [
            container for container in outline.containers if container.key == key
        ]
        if text := outline.text_of(containers):
            return text, containers[0].path, key in winning_paths
    return "", None, False
