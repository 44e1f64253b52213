"""The three jobs end to end: agreement with reference SQL, idempotent reruns, review files."""

import os

from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.plans.blog import run_blog_job
from mentionscope.plans.digest import run_digest_job
from mentionscope.plans.social import run_social_job
from mentionscope.sources.ledger import ledger_create, ledger_scan
from mentionscope.sources.tables import load_table
from mentionscope.settings import DEFAULT_SETTINGS
from tests.brute import social_first_run


def seed(spark, base, table, root):
    ledger_create(spark, load_table(spark, base, table), root)
    return root


def social_run(spark, base, ws):
    return run_social_job(spark, load_table(spark, base, "social_posts"), load_table(spark, base, "package_registry"),
                          os.path.join(ws, "ledger"), os.path.join(ws, "runs"), os.path.join(ws, f"review-{os.urandom(4).hex()}"))


def test_social_second_run_adds_nothing(spark, scratch, odd_dir):
    seed(spark, odd_dir, "post_ledger", os.path.join(scratch, "ledger"))
    seed(spark, odd_dir, "run_log", os.path.join(scratch, "runs"))
    first = social_run(spark, odd_dir, scratch)
    n = first.count()
    assert n > 0
    runs_after_first = ledger_scan(spark, os.path.join(scratch, "runs"), schemas.RUN_LOG).count()
    second = social_run(spark, odd_dir, scratch)
    assert second.count() == 0
    assert ledger_scan(spark, os.path.join(scratch, "runs"), schemas.RUN_LOG).count() == runs_after_first
    assert first.select("post_url").distinct().count() == n


def test_social_first_run_from_empty_history(spark, scratch, small_dir):
    out = social_run(spark, small_dir, scratch)
    runs = ledger_scan(spark, os.path.join(scratch, "runs"), schemas.RUN_LOG).collect()
    assert len(runs) == 1 and runs[0].pipeline == "social"
    assert ledger_scan(spark, os.path.join(scratch, "ledger"), schemas.POST_LEDGER).count() == out.count()


def test_blog_and_digest_second_runs_add_nothing(spark, scratch, medium_dir):
    pages = load_table(spark, medium_dir, "crawled_pages")
    blog_ledger = seed(spark, medium_dir, "blog_ledger", os.path.join(scratch, "blog"))
    sites = load_table(spark, medium_dir, "blog_sites")
    assert run_blog_job(spark, pages, sites, blog_ledger, os.path.join(scratch, "br1")).count() > 0
    assert run_blog_job(spark, pages, sites, blog_ledger, os.path.join(scratch, "br2")).count() == 0
    digest_ledger = seed(spark, medium_dir, "digest_ledger", os.path.join(scratch, "digest"))
    sources = load_table(spark, medium_dir, "newsletter_sources")
    registry = load_table(spark, medium_dir, "package_registry")
    first = run_digest_job(spark, pages, sources, registry, digest_ledger, os.path.join(scratch, "dr1"))
    assert first.count() > 0
    assert first.where(F.col("draft").isNull()).count() == 0
    assert run_digest_job(spark, pages, sources, registry, digest_ledger, os.path.join(scratch, "dr2")).count() == 0


def test_social_matches_brute_force(spark, scratch, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        ws = os.path.join(scratch, os.path.basename(base))
        seed(spark, base, "post_ledger", os.path.join(ws, "ledger"))
        seed(spark, base, "run_log", os.path.join(ws, "runs"))
        rows = lambda t: [r.asDict() for r in load_table(spark, base, t).collect()]
        expected = social_first_run(rows("social_posts"), rows("package_registry"), rows("post_ledger"),
                                    rows("run_log"), DEFAULT_SETTINGS.as_of.replace(tzinfo=None))
        got = {r.post_url: (r.packages, r.posted_at, r.author, r.text, r.credit)
               for r in social_run(spark, base, ws).collect()}
        assert got == expected
