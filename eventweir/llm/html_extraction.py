"""Extract the main text of web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: its article may be shorter than an adjacent notice.
Pages from the same host share a template, so each page scores its containers and votes for the
normalised tag-and-class path of the best one. Votes are aggregated by host, and a second pass
extracts the text of every page using its host's top-ranked paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.html_page import Page
from eventweir.llm.texts import to_utf8_bytes
from eventweir.llm.urls import extract_host

# Pseudo-count of losses that smooths each path's win rate, discounting paths seen on few pages.
_PRIOR_LOSSES = 2
_PATH_TYPE = pa.struct([("path", pa.int64()), ("spelled", pa.string())])
_VOTE_TYPE = pa.struct([("best", _PATH_TYPE), ("paths", pa.list_(pa.int64()))])
_EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("position", pa.int32())])


def winning_paths(
    pages: DataFrame,
    paths_per_host: int = 8,
    min_votes: int = 2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each ``host`` with its top-ranked container paths as ``winners``.

    A host with several templates has several winners. Paths with at least ``min_votes`` are ranked
    by win rate among the pages that contain them, then by path string. This stops a path that holds
    the article in one template from outranking the correct path in another, where it holds an ad.

    Pages with no host or no text in any container do not vote, and duplicate pages each vote.
    Votes are partially aggregated before the shuffle, so skewed hosts are not a problem.
    """

    @F.arrow_udf("best struct<path:long,spelled:string>, paths array<long>")
    def compute_votes(html: pa.Array) -> pa.Array:
        return pa.array(
            [(page.best_path(), page.paths()) for page in map(_parse_html, html)],
            _VOTE_TYPE,
        )

    votes_df = pages.select(
        extract_host(F.col(url_column)).alias("host"),
        compute_votes.asNondeterministic()(to_utf8_bytes(F.col(html_column))).alias(
            "ballot"
        ),
    )
    is_best_path = F.col("path") == F.col("ballot.best.path")
    vote_counts_df = (
        votes_df.filter(F.col("host").isNotNull() & F.col("ballot.best").isNotNull())
        .withColumn("path", F.explode("ballot.paths"))
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_best_path).alias("n_votes"),
            F.min(F.when(is_best_path, F.col("ballot.best.spelled"))).alias("spelled"),
        )
    )
    win_rate = F.col("n_votes") / (F.col("n_pages") + _PRIOR_LOSSES)
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(win_rate.desc(), "spelled")
    )
    winner_struct = F.struct("place", "path", "spelled", "n_votes", "n_pages")
    return (
        vote_counts_df.filter(F.col("n_votes") >= min_votes)
        .withColumn("place", rank)
        .filter(F.col("place") <= paths_per_host)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(winner_struct)).alias("winners"))
    )


def extract_main_text(
    pages: DataFrame,
    winners: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row as a ``page`` struct with its main ``text`` and the ``consensus_path`` used.

    ``winners`` defaults to the ``winning_paths`` of ``pages``. A page with no host, or with none of
    its host's winning paths, falls back to its own best container and has a null ``consensus_path``.

    The text excludes menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles,
    hidden elements and user comments. Character references are decoded, whitespace within a block
    is collapsed to one space, and blocks are joined with newlines in document order. Null or empty
    HTML produces an empty string, and pages are never truncated.
    """
    if winners is None:
        top_paths_df = winning_paths(
            pages, url_column=url_column, html_column=html_column
        )
        winners = checkpoint_to_storage(top_paths_df, "winning-paths")

    @F.arrow_udf("text string, position int")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(html, paths.to_pylist())
        return pa.array(
            [
                _parse_html(page).main_text(host_paths or [])
                for page, host_paths in pairs
            ],
            _EXTRACTION_TYPE,
        )

    with_host_df = pages.select(
        F.struct("*").alias("page"), extract_host(F.col(url_column)).alias("host")
    )
    extraction = extract.asNondeterministic()(
        to_utf8_bytes(F.col("page")[html_column]), F.col("winners.path")
    )
    consensus_path = F.get("winners.spelled", F.col("found.position"))
    return (
        with_host_df.join(winners, "host", "left")
        .withColumn("found", extraction)
        .select("page", "found.text", consensus_path.alias("consensus_path"))
    )


def _parse_html(html: pa.Scalar) -> Page:
    return Page(html.as_py().decode(errors="replace"))
