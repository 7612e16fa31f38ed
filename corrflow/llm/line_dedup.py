"""Drop boilerplate lines: lines that a large share of one site's pages repeat.

Frequency is relative to the site. A line goes from the pages of a site when
more than ``max_share`` of that site's pages hold it, so a menu line of a small
site is found as surely as one of a large site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.operators.lookup import lookup_left_join
from corrflow.session import checkpoint_root


# Sites whose boilerplate is sent to every task; beyond that the pages are joined by site.
BROADCAST_SITES = 10_000
# Page headers and footers stand on a twelfth of a site's pages or more, ordinary repeated lines on a twentieth at most.
MAX_SHARE = 0.065


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(pages: DataFrame, text: str = "text", site: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = 5) -> DataFrame:
    """One row per site with boilerplate: ``site``, ``pages`` and the hashes ``lines`` of its boilerplate lines.

    A page counts once for each distinct line. Blank lines are never
    boilerplate. A line needs ``min_pages`` pages besides the share, since on a
    site of three pages every line is on a third of them. Pages without a site
    form one site.

    A site has at most (lines of an average page / ``max_share``) such lines,
    so its array stays small however many pages it has.
    """
    # A null stands for the page itself: one aggregate then counts lines and pages.
    entries = F.concat(F.array(F.lit(None).cast("string")),
                       F.array_distinct(_lines(F.coalesce(F.col(text), F.lit("")))))
    counts = (pages.select(F.col(site).cast("string").alias("site"), F.explode(entries).alias("line"))
                   .filter(F.col("line").isNull() | (F.trim("line") != ""))
                   .select("site", F.when(F.col("line").isNotNull(), F.xxhash64("line")).alias("line"))
                   .groupBy("site", "line").agg(F.count("*").alias("n"))
                   .filter(F.col("line").isNull() | (F.col("n") >= min_pages)))
    totals = counts.filter(F.col("line").isNull()).select(F.col("site").alias("_site"), F.col("n").alias("pages"))
    return (counts.filter(F.col("line").isNotNull())
                  .join(totals, F.col("site").eqNullSafe(F.col("_site")))
                  .filter(F.col("n") > max_share * F.col("pages"))
                  .groupBy("site", "pages").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, text: str = "text", site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = 5) -> DataFrame:
    """The pages with boilerplate lines cut out of ``text``; adds ``lines_dropped``.

    Every row and column stays; the other lines keep their order and form. A
    null text stays null and an empty one empty, with 0 lines dropped; a page
    of boilerplate alone becomes empty. Repeated rows count as pages of their
    own. An existing column ``lines_dropped`` is replaced.
    """
    checkpoint_root(pages.sparkSession)
    found = (boilerplate_lines(pages, text, site, max_share, min_pages)
             .select(F.col("site").alias("_boilerplate_site"), F.col("lines").alias("_boilerplate")).checkpoint())
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_boilerplate"), F.xxhash64(line)))
    marked = F.col("_boilerplate").isNotNull() & F.col(text).isNotNull()
    # Usually few sites have boilerplate; counted first, they spare the pages a shuffle.
    same_site = F.col(site).cast("string").eqNullSafe(F.col("_boilerplate_site"))
    joined = lookup_left_join(pages, found, same_site, broadcast_rows=BROADCAST_SITES)
    return (joined.withColumn("_kept", F.when(marked, kept))
                  .withColumn("lines_dropped", F.when(marked, F.size(lines) - F.size("_kept")).otherwise(F.lit(0)))
                  .withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
                  .select(*[c for c in pages.columns if c != "lines_dropped"], "lines_dropped"))
