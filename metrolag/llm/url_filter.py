"""Filtering pages by their URL: fixed rules first, then a tree of path templates for each host.

The tree grows from the start of the paths. Numbers and ids in a path become wildcards, and so do segments
that few pages have. Sibling branches are merged if their shares of junk cannot be told apart. A template is
blocked if its smoothed share of junk is high, which judges all its pages by those that have a label. Only
built-in functions are used, and the tree is grown on counts per path shape, never on the pages of a host.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.arrays import let
from metrolag.llm.rows import temp_column_names, with_struct_fields
from metrolag.operators.joins import lookup_join
from metrolag.workspace import AppendOnlyTable, Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    "(?i)(?<![0-9a-z])(?=[a-f]*+[0-9])[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+)*+(?![0-9a-z])"
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)

# Branches that differ from their siblings are merged within this many equal bands of their share of junk.
_NUM_BANDS = 5

_COUNT_COLUMNS = ("pages", "labelled", "junk")


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How templates are grown and judged.

    Every path is followed to its end, however deep. A segment on fewer than ``min_pages`` pages of its
    branch is variable. A branch differs from its siblings beyond ``z_score`` standard errors. Its share of junk
    is drawn towards that of its surroundings by ``smoothing`` pages, and is blocked from ``purity`` up.

    The first ``single_levels`` levels divide the tree one after the other. Below them, all levels of a stride are
    judged side by side, against the node above them, so the passes grow only with the logarithm of the depth.
    """

    min_pages: int = 5
    z_score: float = 2.0
    smoothing: float = 4.0
    purity: float = 0.7
    single_levels: int = 8

    def strides(self) -> Iterator[int]:
        """The number of levels that each pass takes. After the single ones, every pass quadruples the depth."""
        depth = 0
        while True:
            levels = 3 * depth if depth >= max(self.single_levels, 1) else 1
            yield levels
            depth += levels


def _path() -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _extract_host() -> Column:
    host = F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _path_shape() -> Column:
    return F.btrim(
        F.regexp_replace(
            F.regexp_replace(_path(), _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
        ),
        F.lit("/"),
    )


def looks_like_junk(html: Column) -> Column:
    """A rough label for pages that have no other: the visible text is full of symbols, or shouts, or stutters.

    It is null for a page without visible text.
    """

    def judge(text: Column) -> Column:
        def share(pattern: str) -> Column:
            return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)

        signs = (
            (share("[#*$%|]+") > 0.05)
            | (share(r"[A-Z!]{4,}+") > 0.3)
            | (share(r"( [^ ]++)\1{2,}+") > 0.3)
        )
        return F.when(text.rlike(r"\S"), signs)

    return let(F.regexp_replace(html, _MARKUP_PATTERN, " "), judge)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _branch_paths(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """For the ``number`` of each shape that has segments ``ahead``, the ``branch`` and ``name`` of each level."""
    steps = shapes.select(
        "number",
        "node",
        *_COUNT_COLUMNS,
        F.posexplode("ahead").alias("level", "segment"),
    )
    pooled = "try_divide(node.junk, node.labelled)"
    variance = f"labelled * {pooled} * (1 - {pooled}) * (1 - try_divide(labelled, node.labelled))"
    branch = f"""
        CASE WHEN pages < {tree.min_pages} THEN 'variable'
             WHEN abs(junk - labelled * {pooled}) > {tree.z_score} * sqrt({variance})
                 THEN string(least(junk * {_NUM_BANDS} div labelled, {_NUM_BANDS - 1}))
             ELSE 'ordinary' END AS branch
    """
    name = """
        CASE WHEN branch = 'variable' THEN '*'
             WHEN count(*) = 1 THEN min(segment)
             ELSE '(' || min(segment) || '+' || (count(*) - 1) || ')' END AS name
    """
    counted = steps.groupBy("node", "level", "segment").agg(*_sum_counts())
    segments = counted.selectExpr("node.id", "level", "segment", branch)
    ways = lookup_join(
        segments,
        segments.groupBy("id", "level", "branch").agg(F.expr(name)),
        ["id", "level", "branch"],
    )
    taken = lookup_join(
        steps.select("number", "node.id", "level", "segment"),
        ways,
        ["id", "level", "segment"],
    )
    return taken.groupBy("number").agg(
        F.expr("sort_array(collect_list(struct(level, branch, name))) AS route")
    )


def _descend_levels(
    shapes: DataFrame, levels: int, tree: TemplateTreeConfig, scratch: Scratch
) -> DataFrame:
    """Move each path shape down by so many levels, from its ``node`` to the child of all that take the same route.

    A node has its counts, and as its ``prior`` the smoothed share of junk among the other pages of its parent. No
    page is thus counted twice on the way down. Paths that have ended take the empty route. A node of few pages has
    only variable segments, and is followed to its ends at once.

    A shape keeps the ``rest`` of its segments, and is ``finished`` once no shape of its node has any.
    """
    shapes = shapes.withColumn(
        "ahead",
        F.expr(f"if(node.pages < {tree.min_pages}, rest, slice(rest, 1, {levels}))"),
    )
    moved = shapes.join(_branch_paths(shapes, tree), "number", "left").selectExpr(
        "* EXCEPT (template, rest, ahead, route)",
        "md5(concat_ws('/', node.id, route.branch)) AS id",
        "concat_ws('/', template, route.name) AS template",
        "slice(rest, size(ahead) + 1, size(rest)) AS rest",
    )
    moved = scratch.store(moved)
    prior = f"""
        (node.junk - sum(junk) + {tree.smoothing} * node.prior) / (node.labelled - sum(labelled) + {tree.smoothing})
    """
    child = F.struct("id", *_sum_counts(), F.expr(prior).alias("prior")).alias("child")
    children = (
        moved.groupBy("id", "node")
        .agg(child, F.expr("max(size(rest)) = 0 AS finished"))
        .drop("node")
    )
    return (
        lookup_join(moved.drop("node"), children, ["id"])
        .drop("id")
        .withColumnRenamed("child", "node")
    )


def build_path_templates(
    pages: DataFrame, is_junk: Column, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """For each ``host`` and ``shape`` of path, its ``template`` and that template's smoothed ``junk_share``."""
    labelled = pages.select(
        _extract_host().alias("host"),
        _path_shape().alias("shape"),
        is_junk.alias("is_junk"),
    )
    counts = (
        F.count("*").alias("pages"),
        F.count("is_junk").alias("labelled"),
        F.count_if("is_junk").alias("junk"),
    )
    with Scratch() as scratch:
        counted = labelled.groupBy("host", "shape").agg(*counts)
        shapes = scratch.store(
            counted.withColumn("number", F.monotonically_increasing_id())
        )
        [overall] = shapes.agg(F.try_divide(F.sum("junk"), F.sum("labelled"))).first()
        root = F.struct(
            F.md5("host").alias("id"),
            *_sum_counts(),
            F.lit(overall or 0.0).alias("prior"),
        )
        shapes = scratch.store(
            lookup_join(
                shapes, shapes.groupBy("host").agg(root.alias("node")), ["host"]
            )
        )
        shapes = shapes.withColumns(
            {"template": F.lit(""), "rest": F.split("shape", "/")}
        )
        grown = AppendOnlyTable(scratch)
        for levels in tree.strides():
            shapes = (
                grown.add(_descend_levels(shapes, levels, tree, scratch))
                .filter("NOT finished")
                .drop("finished")
            )
            if shapes.isEmpty():
                break
        share = f"(node.junk + {tree.smoothing} * node.prior) / (node.labelled + {tree.smoothing}) AS junk_share"
        return materialize(
            grown.rows()
            .filter("finished")
            .selectExpr("host", "shape", "template", share)
        )


def filter_urls(
    pages: DataFrame,
    is_junk: Column,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Judge the ``url`` of every page. ``is_junk`` labels pages, and is null for those that have no label.

    Adds the ``host`` in lower case, the ``path``, its ``template`` and ``junk_share``, the name of the ``rule``
    that fits, if any, and the ``verdict``. The longest rule wins, and of equally long ones the first.

    A url that is null or lacks ``://`` has an empty host and path, and such pages share one template. Without
    any labels, only rules block. A repeated row counts as often as it occurs. All rows and other columns stay,
    whatever a url's length, the new columns replace any of their names, and an empty table gives no rows.
    """
    key, found = temp_column_names(pages, 2)
    templates = build_path_templates(pages, is_junk, tree)
    packed = templates.select(
        F.struct("host", "shape").alias(key),
        F.struct("template", "junk_share").alias(found),
    )
    keyed = pages.withColumn(
        key, F.struct(_extract_host().alias("host"), _path_shape().alias("shape"))
    )
    placed = with_struct_fields(
        keyed.join(packed, key).withColumns({"host": _extract_host(), "path": _path()}),
        F.col(found),
    )

    def ruling(name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    by_rule = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            ruling(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    by_tree = ruling(
        None, F.when(F.col("junk_share") >= tree.purity, BLOCK).otherwise(ALLOW)
    )
    return with_struct_fields(placed, F.coalesce(*by_rule, by_tree)).drop(key, found)
