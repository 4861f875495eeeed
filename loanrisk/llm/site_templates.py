"""Extract the main text of web pages by removing each site's template.

Every page is parsed once into text blocks and hashed element subtrees (see ``html_blocks``).
Spark counts the pages containing each subtree per host, and frequent subtrees form the host's
template. They are removed along with blocks that the markup identifies as boilerplate, which
handles ads and comments that vary by page, and hosts with too few pages to infer a template.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanrisk.llm.frames import join_skewed_lookup, make_text_udf
from loanrisk.llm.hosts import extract_host
from loanrisk.llm.html_blocks import PAGE_TYPE, read_page
from loanrisk.operators.scaling import with_column_no_pushdown
from loanrisk.session import checkpoint_to_parquet


@dataclass(frozen=True)
class TemplateThresholds:
    """Per-host (min page count, min page fraction) pairs; a subtree meeting any pair is template.

    The second layout pair catches banners and footers that rotate among many variants. Prose needs
    a much higher threshold, because articles also quote each other and share standard sentences.
    """

    layout: tuple[tuple[int, float], ...] = ((3, 0.2), (10, 0.01))
    prose: tuple[tuple[int, float], ...] = ((5, 0.7),)


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Parse ``html`` and return ``page_id``, ``url``, main ``text`` and ``n_template_blocks``.

    The text consists of the remaining blocks, limited to those in an ``article`` or ``main``
    element if there are any. Character references are decoded, whitespace in a block is collapsed,
    and blocks are joined by line feeds. Malformed HTML is parsed best-effort; null gives empty text.

    Pages without a URL have no template. Every row is returned, but pages are deduplicated by host
    and content for template detection, so an article served under many URLs is not removed.
    """
    page_type = to_arrow_type(DataType.fromDDL(PAGE_TYPE))
    parse_udf = make_text_udf(
        lambda texts: pa.array(map(read_page, texts.to_pylist()), page_type), PAGE_TYPE
    )
    parsed_df = pages.select("page_id", "url", parse_udf("html").alias("page"))
    parsed_df = parsed_df.select(
        "page_id", "url", extract_host(F.col("url")).alias("host"), "page.*"
    )
    parsed_df = checkpoint_to_parquet(
        parsed_df.withColumn("content", F.xxhash64(_main_text(F.col("blocks")))),
        "pages",
    )

    template_subtrees = F.filter(
        "subtrees", lambda tree: F.array_contains("template", _subtree_key(tree))
    )
    template_indices = F.transform(
        template_subtrees, lambda tree: F.sequence(tree["first"], tree["end"] - 1)
    )
    block_indices = F.transform("blocks", lambda _, index: index)
    remaining_blocks = F.transform("remaining", lambda index: F.get("blocks", index))
    joined_df = join_skewed_lookup(
        parsed_df,
        _detect_templates(parsed_df, thresholds),
        "host",
        "rows",
        spread_by="page_id",
    )
    page_template_keys = F.array_intersect(
        "template", F.transform("subtrees", _subtree_key)
    )
    return (
        with_column_no_pushdown(joined_df, "template", page_template_keys)
        .withColumn(
            "remaining", F.array_except(block_indices, F.flatten(template_indices))
        )
        .select(
            "page_id",
            "url",
            _main_text(remaining_blocks).alias("text"),
            (F.size("blocks") - F.size("remaining"))
            .cast("long")
            .alias("n_template_blocks"),
        )
    )


def _detect_templates(
    parsed_df: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the row count (``rows``) and template subtree keys (``template``) per ``host``.

    Each template subtree appears on a minimum fraction of the pages, so the number of keys is
    bounded by a multiple of the subtrees per page, regardless of the host's page count.
    """
    deduped_df = parsed_df.groupBy("host", "content").agg(
        F.count("*").alias("rows"), F.min("subtrees.hash").alias("subtrees")
    )
    hosts_df = deduped_df.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum("rows").alias("rows")
    )
    hosts_df = checkpoint_to_parquet(hosts_df, "host-pages")
    candidates_df = (
        deduped_df.where(F.col("host") != "")
        .select("host", F.explode(F.array_distinct("subtrees")).alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .where(
            F.col("count")
            >= min(min_pages for min_pages, _ in thresholds.layout + thresholds.prose)
        )
    )

    def meets_threshold(pairs: tuple[tuple[int, float], ...]) -> Column:
        min_counts = [
            F.greatest(F.lit(min_pages), min_fraction * F.col("pages"))
            for min_pages, min_fraction in pairs
        ]
        return F.col("count") >= F.array_min(F.array(*min_counts))

    subtree = F.col("subtree")
    layout_key = F.when(meets_threshold(thresholds.layout), subtree)
    prose_key = F.when(meets_threshold(thresholds.prose), F.bitwise_not(subtree))
    templates_df = (
        join_skewed_lookup(
            candidates_df, hosts_df, "host", "pages", spread_by="subtree"
        )
        .groupBy("host")
        .agg(
            F.concat(F.collect_list(layout_key), F.collect_list(prose_key)).alias(
                "template"
            )
        )
    )
    return checkpoint_to_parquet(
        hosts_df.drop("pages").join(templates_df, "host", "left"), "templates"
    )


def _subtree_key(subtree: Column) -> Column:
    """Return a subtree's 63-bit hash, bitwise inverted to a negative value for prose."""
    return F.when(subtree["prose"], F.bitwise_not(subtree["hash"])).otherwise(
        subtree["hash"]
    )


def _main_text(blocks: Column) -> Column:
    content_blocks = F.filter(blocks, lambda block: ~block["furniture"])
    article_blocks = F.filter(content_blocks, lambda block: block["in_article"])
    return F.array_join(
        F.when(F.size(article_blocks) > 0, article_blocks).otherwise(content_blocks)[
            "text"
        ],
        "\n",
    )
