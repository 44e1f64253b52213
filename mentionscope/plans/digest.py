"""Newsletter job: new (issue, package) pairs from the issues of each source.

Each source's index page lists its issues; an issue is kept when its URL
matches the source's pattern, its date parses and is on or after the source's
cutoff (the newest date already in the digest ledger, else the source's start
date), and its page was crawled.  On the issue page the first registry name
of each link text counts as a mention (links inside an ``aside`` are left out
for list-layout sources); the links of the list after ``#highlight`` are the
highlights.  Counts and drafts are computed per issue before the ledger is
applied, and pairs already in the ledger are dropped.

Everything that depends on the whole issue (counts, the draft body) is
computed on the issue row from its arrays before the row is exploded into
packages, so no window shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.functions.dates import ISSUE_DATE_FORMATS, parse_date
from mentionscope.functions.matching import NameTable, joined_matches
from mentionscope.functions.text import hyperlink, profile_cell
from mentionscope.operators.filters import issue_url_filter, since_cutoff
from mentionscope.operators.ledger_ops import new_rows, source_high_water
from mentionscope.operators.mentions import (aligned_maintainers, highlight_flag, mention_counts, registry_index,
                                             with_maintainer)
from mentionscope.operators.ordering import sort_keys, with_positions
from mentionscope.operators.pages import digest_index, page_pass, readable, restrict_to
from mentionscope.operators.persist import freeze
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.session import new_scratch_path
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.export import review_export
from mentionscope.sources.ledger import ledger_append, ledger_scan, stage
from mentionscope.sources.registry import first_maintainers, registry_scan

OUTPUT_COLUMNS = ["source_type", "issue_url", "issue_date", "package", "highlighted", "n_mentions",
                  "n_highlights", "maintainer", "draft"]
LEDGER_KEYS = ["source_type", "issue_date", "package"]


def listed_issues(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Index entries passing the source's URL pattern, with parsed dates and source settings."""
    index = page_pass(readable(restrict_to(pages, sources, "index_url")))
    entries = digest_index(index, sources)
    src = broadcast_if_small(sources.select("source_type", "layout", "url_pattern", "start_date"))
    matched = issue_url_filter(entries.join(src, "source_type"))
    return matched.withColumn("issue_date", parse_date(F.col("date_text"), ISSUE_DATE_FORMATS))


def link_names(parsed: DataFrame, registry_names: NameTable) -> DataFrame:
    """(url, names): each link's first registry name with its aside and highlight flags, in link order."""
    # Frozen, since the links are matched and joined back: pages are parsed once.
    links = freeze(parsed.select("url", F.posexplode_outer("page.links").alias("i", "l")).select(
        "url", "i", F.col("l.text").alias("text"), F.col("l.in_aside").alias("in_aside"),
        F.col("l.in_highlight").alias("in_highlight")))
    firsts = joined_matches(links.select("url", "i", "text"), ["url", "i"], "text", registry_names).select(
        "url", "i", F.col("matches")[0]["name"].alias("name"))
    rows = links.join(firsts, ["url", "i"], "left")
    # A page without links keeps its row, with an empty list.
    gathered = rows.groupBy("url").agg(F.array_sort(F.collect_list(
        F.when(F.col("i").isNotNull(), F.struct("i", "name", "in_aside", "in_highlight")))).alias("s"))
    return gathered.select("url", F.transform("s", lambda x: F.struct(
        x["name"].alias("name"), x["in_aside"].alias("in_aside"), x["in_highlight"].alias("in_highlight")))
        .alias("names"))


def _distinct_names(arr: Column, keep) -> Column:
    return F.array_distinct(F.transform(F.filter(arr, lambda n: n["name"].isNotNull() & keep(n)),
                                        lambda n: n["name"]))


def issue_packages(pages: DataFrame, issues: DataFrame, names: NameTable,
                   aside_rule: str = "list_only") -> DataFrame:
    """Issues with their ``mentions`` and ``highlights`` lists (one row per issue).

    ``aside_rule``: ``list_only`` leaves out aside links on list-layout
    sources, ``always`` on every source.  Header-layout sources have no
    highlight list (NULL).
    """
    wanted = freeze(issues)
    parsed = link_names(page_pass(readable(restrict_to(pages, wanted, "issue_url"))), names)
    rows = wanted.join(parsed.withColumnRenamed("url", "issue_url"), "issue_url")
    drop_aside = F.lit(True) if aside_rule == "always" else (F.col("layout") == "list")
    mentions = _distinct_names(F.col("names"), lambda n: ~(drop_aside & n["in_aside"]))
    highlights = F.when(F.col("layout") == "list", _distinct_names(F.col("names"), lambda n: n["in_highlight"]))
    return rows.withColumn("mentions", mentions).withColumn("highlights", highlights).drop("names")


def docs_url(package: Column, settings: MonitorSettings) -> Column:
    return F.concat(F.lit(settings.docs_base_url), package, F.lit("/"))


def _count_phrase(n: Column, noun: str) -> Column:
    """'A tracked package' for one, '3 tracked packages' for more."""
    return F.when(n == 1, F.lit(f"A {noun}")).otherwise(F.concat(n.cast("string"), F.lit(f" {noun}s")))


def issue_body(packages: Column, maintainers: Column, settings: MonitorSettings) -> Column:
    """One line per package: its docs link, its hashtag and, if known, whom to thank.

    ``maintainers`` is aligned with ``packages`` (see
    :func:`~mentionscope.operators.mentions.aligned_maintainers`).
    """
    def line(package, i):
        thanks = F.concat(F.lit(", thanks to "), F.get(maintainers, i))
        return F.concat(F.lit("* "), docs_url(package, settings), F.lit(" #"), package, F.coalesce(thanks, F.lit("")))

    return F.array_join(F.transform(packages, line), "\n")


def issue_drafts(issues: DataFrame, index, settings: MonitorSettings) -> DataFrame:
    """Per issue: ``draft_all`` for monthly-style (header) sources, ``draft_highlights`` for list sources.

    Head, body and footer are separated by blank lines.  The head counts the
    packages (no count for one): all mentions and the issue month for header
    sources, the highlights for list sources.
    """
    keys = ["source_type", "issue_url"]
    issues = aligned_maintainers(issues, index, keys, "mentions", "_mention_by")
    issues = aligned_maintainers(issues, index, keys, "highlights", "_highlight_by")
    month = F.date_format("issue_date", "MMMM yyyy")
    footer = F.concat_ws("\n\n", F.col("issue_url"), F.lit(settings.hashtag))
    head_all = F.concat(_count_phrase(F.col("n_mentions"), "tracked package"), F.lit(" in the "),
                        F.coalesce(month, F.lit("")), F.lit(" picks"))
    head_hl = F.concat(_count_phrase(F.col("n_highlights"), "tracked package"), F.lit(" in this week's highlights!"))
    body_all = issue_body(F.col("mentions"), F.col("_mention_by"), settings)
    body_hl = issue_body(F.coalesce(F.col("highlights"), F.array().cast("array<string>")), F.col("_highlight_by"),
                         settings)
    return issues.withColumn("draft_all", F.concat_ws("\n\n", head_all, body_all, footer)) \
                 .withColumn("draft_highlights", F.concat_ws("\n\n", head_hl, body_hl, footer)) \
                 .drop("_mention_by", "_highlight_by")


def explode_issue(issues: DataFrame) -> DataFrame:
    """One row per issue and mentioned package; ``pos`` from 1 in the issue's list."""
    others = [c for c in issues.columns if c != "mentions"]
    rows = issues.select(*others, F.col("mentions"), F.posexplode("mentions").alias("pos", "package"))
    return rows.withColumn("pos", (F.col("pos") + 1).cast("int"))


def digest_candidates(pages: DataFrame, sources: DataFrame, registry: DataFrame, cutoffs: DataFrame,
                      settings: MonitorSettings) -> DataFrame:
    """All rows of issues on or after their source's cutoff, before the ledger is applied."""
    tracked = registry_scan(registry, settings.deny_packages)
    index = registry_index(first_maintainers(tracked))
    issues = listed_issues(pages, sources).join(broadcast_if_small(cutoffs), "source_type")
    issues = since_cutoff(issues, "issue_date", F.col("cutoff"))
    counted = mention_counts(issue_packages(pages, issues, index.names))
    drafted = issue_drafts(counted, index, settings)
    rows = highlight_flag(explode_issue(drafted))
    draft = (F.when(F.col("layout") == "header", F.col("draft_all"))
             .when(F.col("highlighted"), F.col("draft_highlights")).otherwise(F.lit("")))
    return with_maintainer(rows, index).select(
        "source_type", "issue_url", "issue_date", "package", "highlighted", "n_mentions", "n_highlights",
        "maintainer", draft.alias("draft"))


def digest_mentions(pages: DataFrame, sources: DataFrame, registry: DataFrame, ledger: DataFrame,
                    settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """New (issue, package) rows of the newsletter job (lazy)."""
    cutoffs = freeze(source_high_water(sources, ledger))
    candidates = digest_candidates(pages, sources, registry, cutoffs, settings)
    # Only ledger rows on or after their source's cutoff can equal a candidate.
    reachable = ledger.join(broadcast_if_small(cutoffs), "source_type").where(F.col("issue_date") >= F.col("cutoff"))
    return new_rows(candidates, reachable, LEDGER_KEYS).select(*OUTPUT_COLUMNS)


def ledger_form(rows: DataFrame) -> DataFrame:
    return rows.select("source_type", "issue_date", "package", "issue_url", "highlighted", "draft",
                       F.lit(None).cast("string").alias("approved"))


def run_digest_job(spark: SparkSession, pages: DataFrame, sources: DataFrame, registry: DataFrame,
                   ledger_root: str, review_path: str, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the newsletter job against a ledger folder; returns the rows added."""
    ledger = ledger_scan(spark, ledger_root, schemas.DIGEST_LEDGER)
    added = stage(spark, digest_mentions(pages, sources, registry, ledger, settings),
                  new_scratch_path(spark, "digest-new"))
    n = ledger_append(spark, ledger_form(added), ledger_root)
    if n:
        review_sheet(spark, added, review_path, settings)
    return added


def review_sheet(spark: SparkSession, rows: DataFrame, path: str, settings: MonitorSettings) -> DataFrame:
    """Write new rows as a review sheet with live links to issue, docs and maintainer; returns it read back."""
    cells = rows.select(
        "source_type", "issue_url", hyperlink(F.col("issue_url"), F.lit("Original Post")).alias("issue_cell"), "issue_date",
        "package", "highlighted", hyperlink(docs_url(F.col("package"), settings), F.lit("Docs Link Work?")).alias("docs_cell"),
        profile_cell(F.col("maintainer"), settings).alias("maintainer_cell"), "draft",
        F.lit("").alias("approved"), F.lit("").alias("media"))
    ordered = with_positions(cells, sort_keys(["issue_date", "source_type", "package", "issue_url"]))
    return review_export(spark, ordered.select("pos", *[c for c in cells.columns if c != "issue_url"]), path,
                         formula_cols=("issue_cell", "docs_cell", "maintainer_cell"))
