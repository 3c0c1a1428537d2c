"""Line-level deduplication: remove boilerplate lines that repeat across a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import round_for_comparison
from leadloom.functions.text import null_to_empty, strip
from leadloom.llm.joins import skew_aware_join
from leadloom.session import materialize


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str,
    max_ratio: float = 0.05,
    min_pages: int = 4,
    max_loss: float = 1.0,
) -> DataFrame:
    """Remove per-host boilerplate from `text`, and add `n_lines` (the original line count) and `n_removed`.

    A line is boilerplate if it appears on more than `max_ratio` of its host's pages and on at least `min_pages`,
    which exempts hosts too small for the ratio to be meaningful. Lines are split on line feeds, trimmed and compared
    by 64-bit hash. A line counts once per page, and all its occurrences are removed. Blank lines are kept, and the
    remaining lines keep their original order and content.

    If `max_loss` is below 1, pages that would lose more than that fraction of their characters are excluded from the
    line counts. Near-duplicates of an article then stay intact, unless other pages also repeat their lines.

    A page is a distinct text within a host. Exact copies and duplicate rows count once but are all rewritten, so an
    article served at many URLs neither becomes boilerplate nor masks the boilerplate on other pages. Null hosts are
    grouped as one host. Null and empty texts are unchanged and count as pages with no lines. A page containing only
    boilerplate becomes empty, and long pages are not truncated. Other columns pass through, except that existing
    `n_lines` and `n_removed` columns are replaced. Empty input gives an empty result.
    """
    site_hash = F.xxhash64(host)
    page_key = F.struct("doc_id", F.xxhash64(site_hash, "text").alias("content"))
    pages = docs.drop("n_lines", "n_removed").select(
        F.struct("*").alias("doc"), page_key.alias("page"), site_hash.alias("site")
    )
    lines = materialize(_hash_lines(pages))
    boilerplate = _find_boilerplate_lines(lines, lines, max_ratio, min_pages)
    if max_loss < 1:
        page_loss = (
            boilerplate.select("page", "position", "share")
            .distinct()
            .groupBy("page")
            .agg(F.sum("share").alias("loss"))
        )
        eligible_lines = skew_aware_join(
            lines,
            page_loss.filter(round_for_comparison("loss") > max_loss).select("page"),
            "page",
            "anti",
        )
        boilerplate = _find_boilerplate_lines(
            lines, eligible_lines, max_ratio, min_pages
        )
    removals = boilerplate.groupBy("page").agg(
        F.collect_set("position").alias("removed")
    )
    return _drop_lines(skew_aware_join(pages, removals, "page"))


def _hash_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into lines with their position, fraction of the page and host-scoped hash (null if blank).

    Every page produces a row at position 0.
    """
    exploded = F.posexplode(F.split(null_to_empty("doc.text"), "\n")).alias(
        "position", "line"
    )
    lines = pages.withColumn("size", F.length("doc.text") + 1).select(
        "page", "site", "size", exploded
    )
    page_fraction = (F.length("line") + 1) / F.col("size")
    stripped = strip("line")
    line_hash = F.when(stripped != "", F.xxhash64("site", stripped))
    return lines.select(
        "page",
        "site",
        "position",
        page_fraction.alias("share"),
        line_hash.alias("line"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, eligible_lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the `lines` whose page frequency in `eligible_lines` meets the boilerplate thresholds."""
    page_count = F.count_distinct("page.content")
    site_totals = (
        lines.filter("position = 0").groupBy("site").agg(page_count.alias("site_pages"))
    )
    line_counts = (
        eligible_lines.filter("line is not null")
        .groupBy("site", "line")
        .agg(page_count.alias("pages"))
    )
    candidates = skew_aware_join(
        line_counts.filter(F.col("pages") >= min_pages),
        site_totals,
        "site",
        spread="line",
    )
    boilerplate = candidates.filter(
        F.col("pages") / F.col("site_pages") > max_ratio
    ).select("line")
    return skew_aware_join(
        lines.filter("line is not null"), boilerplate, "line", "semi", spread="page"
    )


def _drop_lines(pages: DataFrame) -> DataFrame:
    lines, text = F.col("lines"), F.col("doc.text")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    return (
        pages.withColumn("lines", F.split(text, "\n"))
        .select(
            F.col("doc")
            .withField(
                "text", F.when(F.isnull("removed"), text).otherwise(cleaned_text)
            )
            .alias("doc"),
            F.when(text != "", F.size(lines)).otherwise(0).alias("n_lines"),
            F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
        )
        .select("doc.*", "n_lines", "n_removed")
    )
