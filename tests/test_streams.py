"""Streaming jobs: equal to the batch job when read at once, never more, and safe to restart or replay."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.operators.ledger_ops import new_rows
from mentionscope.plans import reports
from mentionscope.plans.social import LEDGER_KEYS, social_candidates
from mentionscope.settings import DEFAULT_SETTINGS
from mentionscope.sources.ledger import ledger_create, ledger_scan
from mentionscope.sources.tables import load_table
from mentionscope.streaming import hourly, social_stream
from mentionscope.streaming.hourly import finished_hours, hourly_table, start_hourly_stream
from mentionscope.streaming.social_stream import STREAM_COLUMNS, start_social_stream, stream_output


def land(spark, base, landing, parts, only=None):
    """Write the sample posts as ``parts`` files in fetched_at order (or just the parts in ``only``)."""
    posts = load_table(spark, base, "social_posts")
    bounds = posts.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).collect()[0]
    step = (bounds.hi - bounds.lo) / parts
    folders = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        part = posts.where(F.col("fetched_at") >= bounds.lo + step * i)
        if i < parts - 1:
            part = part.where(F.col("fetched_at") < bounds.lo + step * (i + 1))
        folder = os.path.join(landing, f"part-{i:03d}")
        part.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def batch_expectation(spark, base):
    ledger = load_table(spark, base, "post_ledger")
    cutoff = ledger.agg(F.max("posted_at")).collect()[0][0]
    cands = social_candidates(load_table(spark, base, "social_posts"), load_table(spark, base, "package_registry"),
                              DEFAULT_SETTINGS, cutoff, None)
    return {tuple(r) for r in new_rows(cands, ledger, LEDGER_KEYS).select(*STREAM_COLUMNS).collect()}


def run_stream(spark, base, ws, max_files):
    ledger = os.path.join(ws, "ledger")
    if not os.path.exists(ledger):
        ledger_create(spark, load_table(spark, base, "post_ledger"), ledger)
    query = start_social_stream(spark, os.path.join(ws, "landing", "*"), load_table(spark, base, "package_registry"),
                                ledger, os.path.join(ws, "added"), os.path.join(ws, "state"),
                                max_files_per_trigger=max_files)
    query.awaitTermination()
    return [tuple(r) for r in stream_output(spark, os.path.join(ws, "added")).collect()]


def test_stream_in_one_batch_equals_batch(spark, scratch, small_dir):
    land(spark, small_dir, os.path.join(scratch, "landing"), 3)
    got = run_stream(spark, small_dir, scratch, None)
    assert len(got) == len(set(got))
    assert set(got) == batch_expectation(spark, small_dir)


def test_stream_in_many_batches_never_adds_more(spark, scratch, small_dir):
    land(spark, small_dir, os.path.join(scratch, "landing"), 5)
    got = run_stream(spark, small_dir, scratch, 1)
    urls = [r[0] for r in got]
    assert len(urls) == len(set(urls))
    wanted = batch_expectation(spark, small_dir)
    assert set(got) <= wanted
    # About 3 % of the posts arrive days late and may be missing.
    assert len(got) >= 0.9 * len(wanted) > 0


def test_restart_resumes_without_repeats(spark, scratch, small_dir):
    landing = os.path.join(scratch, "landing")
    land(spark, small_dir, landing, 4, only={0, 1})
    first = run_stream(spark, small_dir, scratch, 1)
    land(spark, small_dir, landing, 4, only={2, 3})
    second = run_stream(spark, small_dir, scratch, 1)
    assert set(first) <= set(second)
    urls = [r[0] for r in second]
    assert len(urls) == len(set(urls))
    assert set(second) <= batch_expectation(spark, small_dir)
    ledger = ledger_scan(spark, os.path.join(scratch, "ledger"), schemas.POST_LEDGER)
    assert ledger.count() == load_table(spark, small_dir, "post_ledger").count() + len(second)


def test_replayed_batch_adds_nothing(spark, scratch, small_dir):
    from mentionscope.operators.mentions import registry_index
    from mentionscope.sources.registry import first_maintainers, registry_scan
    from mentionscope.streaming.social_stream import batch_writer, searched_stream
    ledger = os.path.join(scratch, "ledger")
    ledger_create(spark, load_table(spark, small_dir, "post_ledger"), ledger)
    tracked = registry_scan(load_table(spark, small_dir, "package_registry"))
    write = batch_writer(spark, registry_index(first_maintainers(tracked)), DEFAULT_SETTINGS, ledger,
                         os.path.join(scratch, "added"), os.path.join(scratch, "batches"))
    batch = searched_stream(load_table(spark, small_dir, "social_posts"), DEFAULT_SETTINGS, None)
    write(batch, 0)
    once = ledger_scan(spark, ledger, schemas.POST_LEDGER).count()
    write(batch, 0)
    assert ledger_scan(spark, ledger, schemas.POST_LEDGER).count() == once


def test_hourly_counts(spark, scratch, small_dir):
    posts = load_table(spark, small_dir, "social_posts")
    registry = load_table(spark, small_dir, "package_registry")
    mentions = reports.archive_mention_posts(posts, registry)
    exact = {(r.package, r.w): r.n for r in reports.package_rows(mentions).groupBy(
        "package", F.date_trunc("hour", "created_at").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for files, name in ((None, "one"), (1, "many")):
        ws = os.path.join(scratch, name)
        land(spark, small_dir, os.path.join(ws, "landing"), 4)
        query = start_hourly_stream(spark, os.path.join(ws, "landing", "*"), registry, os.path.join(ws, "counts"),
                                    os.path.join(ws, "checkpoint"), max_files_per_trigger=files)
        query.awaitTermination()
        got = {(r.package, r.window_start): r.n_posts for r in hourly_table(spark, os.path.join(ws, "counts")).collect()}
        assert all(exact.get(k, 0) >= v for k, v in got.items())
        if files is None:
            assert got == exact
        assert sum(got.values()) >= 0.9 * sum(exact.values())


def test_each_finished_hour_stands_once_with_its_final_count(spark, scratch, small_dir):
    registry = load_table(spark, small_dir, "package_registry")
    landing, counts = os.path.join(scratch, "landing"), os.path.join(scratch, "counts")
    newest = None
    for parts in ({0, 1}, {2, 3}):  # stopped and started again
        land(spark, small_dir, landing, 4, only=parts)
        start_hourly_stream(spark, os.path.join(landing, "*"), registry, counts, os.path.join(scratch, "checkpoint"),
                            max_files_per_trigger=1).awaitTermination()
        newest = spark.read.schema(schemas.SOCIAL_POSTS).parquet(os.path.join(landing, "*")).agg(F.max("created_at")).first()[0]
        now = {(r.package, r.window_start): r.n_posts for r in hourly_table(spark, counts).collect()}
        done = [tuple(r) for r in finished_hours(spark, counts).collect()]
        assert len(done) == len({r[:2] for r in done})
        over = newest - dt.timedelta(days=1, hours=1)
        assert {r[:2]: r[2] for r in done} == {k: n for k, n in now.items() if k[1] <= over}
        assert 0 < len(done) < len(now)


def test_names_of_a_batch_are_looked_up_once(spark, scratch, small_dir, monkeypatch):
    """What several steps read is stored when the first of them runs."""
    stored = []

    def watch(module, function, place):
        real = getattr(module, function)

        def watched(*args, **kwargs):
            stored.append(args[place].storageLevel.useMemory)
            return real(*args, **kwargs)
        monkeypatch.setattr(module, function, watched)

    watch(social_stream, "credit", 0)
    watch(hourly, "ledger_append", 1)
    land(spark, small_dir, os.path.join(scratch, "landing"), 1)
    assert run_stream(spark, small_dir, scratch, None) and stored and all(stored)
    stored.clear()
    start_hourly_stream(spark, os.path.join(scratch, "landing", "*"), load_table(spark, small_dir, "package_registry"),
                        os.path.join(scratch, "counts"), os.path.join(scratch, "checkpoint")).awaitTermination()
    assert len(stored) >= 2 and all(stored)  # the counts and the finished hours
