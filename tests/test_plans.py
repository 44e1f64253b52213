"""Physical plans: Python only in page passes, no nested-loop joins, filters and columns pushed to the scan."""

import pytest

from mentionscope.plans import catalog

# Jobs that read the crawl parse HTML on executors; all others stay in the JVM.
PAGE_JOBS = {
    "page_lookup", "archive_page_count", "page_frontier", "archive_posts", "post_bodies", "anchor_texts",
    "zip_unnest", "normalize_dates", "exclude_self_authored", "keyword_flags", "blog_backfill", "crawl_coverage",
    "blog_site_activity", "digest_index", "issue_url_filter", "content_anchors", "highlight_anchors",
    "mentions_first_per_anchor", "mention_counts", "highlight_flag", "union_sources", "issue_context",
    "digest_drafts", "issue_body", "digest_issues", "newsletter_package_history", "cross_source_mentions",
    "coverage_report", "digest_source_health", "blog_mentions_history", "blog_package_mentions", "newsletter_uplift",
    "maintainer_notices",
}
JOBS = sorted(n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
              and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
              and n not in {"month_frontier_range"})
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    if name not in PAGE_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_cutoff_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(catalog.since_cutoff(spark, small_dir))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<post_id:bigint,created_at:timestamp>" in plan


def test_search_prunes_columns(spark, small_dir):
    plan = plan_of(catalog.post_search(spark, small_dir))
    assert "lang" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "is_retweet" in plan
