"""Extract the main text of web pages by inferring each host's page template.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). Tokens with the same
occurrence vector (count per page) across a host form an equivalence class. Frequent classes that are consistently
ordered and nested make up the template, and the gaps between their tokens are its slots.

Occurrence vectors are never materialised. Each is represented by a sum of hashes that is partially aggregated
before the shuffle, so the pages of a very large host are never collected in one partition. A template's token
count is at most that of the host's average page divided by ``min_share``.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_rows
from tillwright.llm.columns import named, unique_column_name, sanitise_text
from tillwright.llm.html_pages import TEXT, Page
from tillwright.llm.html_templates import (
    extract_article_text,
    match_template,
    count_prose_per_gap,
)
from tillwright.operators.skew import lookup_join
from tillwright.workspace import materialize

MIN_PAGES = 4
MIN_SHARE = 0.1

_MIN_MATCH_SHARE = 0.9
_DUPLICATE_SHARE = 0.7
_HOST = r"\A\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add a ``text`` column holding the article without menus, notices, adverts, comments, scripts or markup.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. ``templates`` defaults to those inferred from ``pages``. Pages without a host template, such as
    those with a null URL, fall back to markup and prose-share heuristics. Null or empty HTML, or a page without an
    article, yields an empty string. Ties between slots go to the first one, and duplicate rows get the same text.
    """
    templates = infer_templates(pages, url, html) if templates is None else templates
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    lookup_df = templates.select(
        F.col("host").alias(host_col), F.struct("classes", "slots").alias(template_col)
    )

    def extract_text(
        markup: str, classes: list | None, slots: list | None
    ) -> tuple[str]:
        return (extract_article_text(Page(markup), classes or [], dict(slots or [])),)

    joined_df = lookup_join(
        pages.withColumn(host_col, _extract_host(url)), lookup_df, host_col, "left"
    )
    template_fields = (F.col(template_col)[name] for name in ("classes", "slots"))
    return map_rows(
        joined_df, extract_text, "text string", sanitise_text(html), *template_fields
    ).drop(host_col, template_col)


def infer_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return one row per ``host`` with its valid ``classes``, outermost first, and the prose totals of its ``slots``.

    All of a host's pages are used. A class must occur on at least ``min_pages`` pages and ``min_share`` of the
    host's pages, and be correctly ordered and nested on at least 90% of those where it occurs.
    """
    html_df = pages.select(
        _extract_host(url).alias("host"), sanitise_text(html).alias("html")
    ).filter(F.col("host") != "")
    schema = "roles array<bigint>, prose array<int>, times array<int>, is_text array<boolean>, page_prose bigint"
    outlines_df = materialize(
        map_rows(html_df, _extract_outline, schema, F.col("html")).drop("html")
    )
    candidates_df = materialize(
        _find_candidate_classes(outlines_df, min_pages, min_share)
    )

    schema = "evidence array<struct<class: int, slot: bigint, amount: bigint>>"
    page_stats_df = map_rows(
        lookup_join(outlines_df, candidates_df, "host"),
        _compute_page_stats,
        schema,
        *map(F.col, ("roles", "prose", "classes"))
    )
    grouped_stats = page_stats_df.select("host", F.inline("evidence")).groupBy(
        "host", "class", "slot"
    )
    totals_df = grouped_stats.agg(
        F.sum("amount").alias("amount"), F.count("*").alias("pages")
    )
    is_valid = F.col("amount") >= _MIN_MATCH_SHARE * F.col("pages")
    host_stats_df = totals_df.groupBy("host").agg(
        F.collect_list(F.when(is_valid, F.col("class"))).alias("valid"),
        F.collect_list(
            F.when(F.col("slot").isNotNull(), F.struct("slot", "amount"))
        ).alias("slots"),
    )
    valid_classes = F.transform(
        F.sort_array("valid"), lambda class_idx: F.col("classes")[class_idx]
    )
    templates_df = candidates_df.join(host_stats_df, "host")
    return materialize(
        templates_df.select(
            "host",
            valid_classes.alias("classes"),
            F.map_from_entries("slots").alias("slots"),
        )
    )


def _extract_host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(named(url), F.lit("")), _HOST, 1))


def _extract_outline(markup: str) -> tuple:
    """Return a page's structure without its text. ``times`` holds a role's count at its first token, then 0."""
    page = Page(markup)
    role_counts = Counter(page.roles)
    token_counts = [role_counts.pop(role, 0) for role in page.roles]
    return (
        page.roles,
        page.prose,
        token_counts,
        [kind == TEXT for kind in page.kinds],
        sum(page.prose),
    )


def _find_candidate_classes(
    outlines_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the large and frequent equivalence ``classes`` per ``host``, outermost first, each with ordered roles."""
    exploded_tokens = F.posexplode(F.arrays_zip("roles", "prose", "times", "is_text"))
    tokens_df = outlines_df.withColumn("page", F.xxhash64("roles")).select(
        "host", "page", "page_prose", exploded_tokens
    )
    tokens_df = tokens_df.select("host", "page", "page_prose", "pos", "col.*").filter(
        F.col("times") > 0
    )
    role_stats_df = tokens_df.groupBy(
        "host", F.col("roles").alias("role"), "is_text"
    ).agg(
        F.count("*").alias("pages"),
        F.sum("times").alias("occurrences"),
        F.sum(F.hash("page", "times")).alias("signature"),
        F.sum("pos").alias("order"),
        F.try_divide(
            F.sum(F.col("prose").cast("bigint") * F.col("times")), F.sum("page_prose")
        ).alias("prose_share"),
    )
    page_counts_df = outlines_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_df = lookup_join(
        role_stats_df.filter(F.col("pages") >= min_pages),
        page_counts_df,
        "host",
        keys_like=outlines_df,
    )
    frequent_df = frequent_df.filter(F.col("pages") >= min_share * F.col("host_pages"))

    classes_df = frequent_df.groupBy("host", "pages", "occurrences", "signature").agg(
        F.sort_array(F.collect_list(F.struct("order", "role", "is_text"))).alias(
            "members"
        ),
        F.count_if(~F.col("is_text")).alias("tags"),
        F.coalesce(F.sum("prose_share") > _DUPLICATE_SHARE, F.lit(False)).alias(
            "is_copy"
        ),
    )
    # Treat text as a duplicated article if its class has no tags or accounts for most of its pages' prose.
    members = F.filter("members", lambda member: ~(member.is_text & F.col("is_copy")))
    classes_df = classes_df.filter(F.col("tags") > 0).withColumn("members", members)
    # A lone repeating element, such as a paragraph, is slot content and not part of the template.
    large_classes_df = classes_df.filter(
        (F.size("members") > 2) | (F.col("occurrences") == F.col("pages"))
    )
    roles = F.col("members.role").alias("roles")
    outermost_first = F.struct(
        -F.col("pages"), "occurrences", F.col("members")[0].order, roles
    )
    return large_classes_df.groupBy("host").agg(
        F.sort_array(F.collect_list(outermost_first))["roles"].alias("classes")
    )


def _compute_page_stats(
    roles: list[int], prose: list[int], classes: list[list[int]]
) -> tuple[list[tuple]]:
    """Return whether each class matches the page, and the prose length of each slot. Only the longest occurrence of
    a repeated slot counts, so that many comments do not outweigh one article."""
    template_match = match_template(roles, classes)
    max_prose_by_slot = {
        roles[gap]: length
        for gap, length in reversed(
            count_prose_per_gap(prose, template_match).most_common()
        )
    }
    class_stats = [
        (class_idx, None, int(is_match))
        for class_idx, is_match in template_match.fits.items()
    ]
    return (
        class_stats
        + [(None, slot, length) for slot, length in max_prose_by_slot.items()],
    )
