"""Main text extraction by wrapper induction: text shared across a host's pages is template, the rest is content.

Each page is parsed once. Each *layout* (a distinct DOM tree within a host) is aligned with the host's most
common layout, which maps its nodes to *slots*. Slot statistics are then computed over all pages with plain
aggregations, so there is no limit on the number of pages per host.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlens.llm.batches import sliced_udf
from meterlens.llm.columns import pack_columns, let, unpack_columns, text_or_empty
from meterlens.llm.dom import read_page, iter_slot_paths
from meterlens.llm.staging import Stage, scratch_tables, staged
from meterlens.scaling.joins import join_lookup

# A slot holds rotating boilerplate or ads if most of its texts repeat and they average at least this many occurrences.
MIN_ROTATION = 10
MAX_LINK_SHARE = 0.5

_PAGE_SCHEMA = (
    "shape string, blocks array<struct<node int, text string, link_chars int>>"
)
_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, constant_share: float = 0.7
) -> DataFrame:
    """Replace `html` with the article `text`: blocks in page order, whitespace collapsed and HTML entities decoded.

    Text is treated as template if it appears in the same slot on at least `min_pages` distinct pages and at
    least `constant_share` of the host's pages. Slots that rotate through a few texts or contain mostly links
    are also template. The article is the remaining text around the slot with the most varying text. Variation
    cannot distinguish an article from comments or changing ads, so elements marked up as boilerplate are
    always excluded.

    All input rows are preserved. Null, empty or text-free HTML yields empty text. Duplicate pages count once,
    and a host whose pages mostly repeat one article has no constant texts. A title inside an `article` element
    is always kept. Pages that have no `url`, or are the only page on their host, use only their own slots.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    parsed = pages.select(
        pack_columns(pages, "html"),
        host.alias("host"),
        sliced_udf(_parse_pages, _PAGE_SCHEMA)(text_or_empty("html")).alias("page"),
    ).select("row", "host", "page.*", xxhash64("page.blocks.text").alias("content"))
    parsed = parsed.withColumn(
        "host", xxhash64(coalesce("host", col("content").cast("string")))
    )
    parsed = staged(parsed.withColumn("layout", xxhash64("host", "shape")))

    with scratch_tables(pages.sparkSession, "wrappers") as stage:
        page_summaries = parsed.select(
            "host",
            "layout",
            "content",
            transform("blocks", _summarise_block).alias("blocks"),
        )
        page_summaries = stage(page_summaries.dropDuplicates(["layout", "content"]))
        layouts = stage(_align_layouts(parsed, stage))
        layout_rules = staged(
            _build_extraction_rules(
                layouts,
                stage(
                    _compute_slot_stats(
                        page_summaries, layouts, min_pages, constant_share
                    )
                ),
            )
        )

    def is_content(block: Column) -> Column:
        rule = col("rules")[block.node]
        return rule.is_content & ~array_contains(rule.constants, xxhash64(block.text))

    pages_with_rules = join_lookup(
        parsed.select("row", "layout", "blocks"), layout_rules, ["layout"]
    )
    return unpack_columns(
        pages_with_rules, text=array_join(F.filter("blocks", is_content)["text"], " ")
    )


def _summarise_block(block: Column) -> Column:
    return struct(
        block.node.alias("node"),
        xxhash64(block.text).alias("value"),
        length(block.text).alias("chars"),
        block.link_chars.alias("link_chars"),
    )


def _align_layouts(parsed: DataFrame, stage: Stage) -> DataFrame:
    """Return each layout with the slot paths of its nodes and the number of distinct pages on its host."""
    page_counts = parsed.groupBy("host", "layout").agg(
        count_distinct("content").alias("n_pages")
    )
    layouts = stage(
        page_counts.join(parsed.select("layout", "shape").distinct(), "layout")
    )
    hosts = layouts.groupBy("host").agg(
        F.max(struct("n_pages", "shape"))["shape"].alias("typical"),
        F.sum("n_pages").alias("host_pages"),
    )
    slots = arrow_udf(_align_shapes, "array<string>")("shape", "typical")
    return join_lookup(layouts, stage(hosts), ["host"]).select(
        "host", "layout", "host_pages", slots.alias("slots")
    )


def _compute_slot_stats(
    page_summaries: DataFrame, layouts: DataFrame, min_pages: int, constant_share: float
) -> DataFrame:
    """Compute the constant text hashes, amount of varying text and template flags for each slot of each host."""
    slot_keys = transform("slots", lambda path: xxhash64("host", path)).alias("slots")
    pages = join_lookup(
        page_summaries, layouts.select("layout", "host_pages", slot_keys), ["layout"]
    )
    blocks_with_slots = transform(
        "blocks",
        lambda block: block.withField("slot", col("slots")[block.node]).dropFields(
            "node"
        ),
    )
    value_counts = (
        pages.select("host_pages", inline(array_distinct(blocks_with_slots)))
        .groupBy("slot", "value", "chars", "host_pages")
        .agg(count("*").alias("n_pages"), F.sum("link_chars").alias("link_chars"))
    )
    is_constant = col("n_pages") >= greatest(
        lit(min_pages), constant_share * col("host_pages")
    )
    total_chars = col("chars") * col("n_pages")
    is_repetitive = F.sum("n_pages") >= MIN_ROTATION * count("*")
    is_mostly_constant = 2 * F.sum(when(is_constant, total_chars).otherwise(0)) > F.sum(
        total_chars
    )
    return value_counts.groupBy("slot").agg(
        # Each constant appears on most pages, so this list is roughly bounded by the number of blocks per page.
        collect_list(when(is_constant, col("value"))).alias("constants"),
        F.sum(
            when(~is_constant, col("chars") - col("link_chars") / col("n_pages"))
        ).alias("varying"),
        (is_repetitive & (2 * count_if(col("n_pages") > 1) > count("*"))).alias(
            "rotates"
        ),
        (F.sum("link_chars") > MAX_LINK_SHARE * F.sum(total_chars)).alias("is_menu"),
        (is_repetitive | is_mostly_constant).alias("is_copied"),
    )


def _build_extraction_rules(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Build each layout's `rules`: per node, whether it is content and which constant texts to exclude."""
    nodes = layouts.select("host", "layout", posexplode("slots").alias("node", "path"))
    nodes = nodes.withColumn("slot", xxhash64("host", "path")).join(
        slot_stats, "slot", "left"
    )
    nodes = nodes.fillna(
        {"varying": 0.0, "rotates": False, "is_menu": False, "is_copied": False}
    )
    rank_key = struct(
        col("path").contains("/article:").alias("is_marked"),
        "varying",
        array_size("constants").alias("n_constants"),
        "path",
        "is_copied",
    )
    nodes_by_layout = nodes.groupBy("layout").agg(
        F.max(rank_key).alias("main"),
        sort_array(
            collect_list(struct("node", "path", "constants", "rotates", "is_menu"))
        ).alias("nodes"),
    )
    main_slot = col("main")
    empty_array = array().cast("array<bigint>")

    def build_rule(article_path: Column, node: Column) -> Column:
        is_title = node.path.rlike("/h1:[^/]*/$")
        is_in_article = node.path.startswith(article_path) | (
            is_title & ~main_slot.is_marked
        )
        may_repeat = main_slot.is_copied | (is_title & main_slot.is_marked)
        is_template = (node.rotates & ~may_repeat) | (node.is_menu & ~is_title)
        constants = when(may_repeat, empty_array).otherwise(
            coalesce(node.constants, empty_array)
        )
        return struct(
            (is_in_article & ~is_template).alias("is_content"),
            constants.alias("constants"),
        )

    rules = let(
        _container_path(main_slot.path),
        lambda article_path: transform(
            "nodes", lambda node: build_rule(article_path, node)
        ),
    )
    return nodes_by_layout.select("layout", rules.alias("rules"))


def _container_path(path: Column) -> Column:
    """Return the path of the article enclosing a slot: an `article`, a `main`, a table cell or the nearest container."""
    semantic_paths = [
        nullif(regexp_extract(path, f"^.*?/{tag}:[^/]*/", 0), lit(""))
        for tag in ("article", "main")
    ]
    nearest_container = regexp_replace(
        path, "(/(ul|ol|li|dl|blockquote|section):[^/]*)*/(?!td:)[^/]*/$", "/"
    )
    return coalesce(*semantic_paths, nearest_container)


def _parse_pages(pages: pa.Array) -> pa.Array:
    block_type = pa.struct(
        {"node": pa.int32(), "text": pa.string(), "link_chars": pa.int32()}
    )
    parsed = [
        (json.dumps(shape), blocks)
        for shape, blocks in map(read_page, pages.to_pylist())
    ]
    return pa.array(
        parsed, pa.struct({"shape": pa.string(), "blocks": pa.list_(block_type)})
    )


def _align_shapes(shapes: pa.Array, typical: pa.Array) -> pa.Array:
    pairs = zip(shapes.to_pylist(), typical.to_pylist())
    return pa.array(
        [list(iter_slot_paths(*map(json.loads, pair))) for pair in pairs],
        pa.list_(pa.string()),
    )
