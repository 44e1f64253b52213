"""Ledger folders, run stamps, snapshots, compaction and review files."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.operators.ledger_ops import new_rows
from mentionscope.plans.maintenance import export_ledger_review, latest_snapshot, ledger_compaction, post_ingest
from mentionscope.sources import ledger as ledgers
from mentionscope.sources.ledger import (ledger_append, ledger_create, ledger_newest, ledger_recovery, ledger_rewrite,
                                         ledger_scan)
from mentionscope.sources.runs import run_stamp
from mentionscope.sources.tables import load_table


def test_absent_ledger_is_empty(spark, scratch):
    rows = ledger_scan(spark, os.path.join(scratch, "none"), schemas.POST_LEDGER)
    assert rows.count() == 0 and rows.schema == schemas.POST_LEDGER


def test_other_read_errors_raise(spark, scratch):
    bad = os.path.join(scratch, "bad.parquet")
    with open(bad, "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        ledger_scan(spark, bad, schemas.POST_LEDGER).collect()


def test_append_create_and_empty_batch(spark, scratch, small_dir):
    root = os.path.join(scratch, "ledger")
    rows = load_table(spark, small_dir, "post_ledger")
    assert ledger_append(spark, rows.limit(0), root) == 0
    assert not os.path.exists(root)
    n = rows.count()
    assert ledger_append(spark, rows, root) == n
    assert ledger_append(spark, rows, root) == n
    assert ledger_scan(spark, root, schemas.POST_LEDGER).count() == 2 * n


def cut_off(monkeypatch, write):
    """Run a write that is stopped when its rows are stored but not yet recorded as complete."""
    record = ledgers._record

    def stop(*args, complete, **kwargs):
        if complete:
            raise KeyboardInterrupt
        record(*args, complete=complete, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(ledgers, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            write()


@pytest.mark.parametrize("recover", [True, False])
def test_writes_that_were_cut_off(spark, scratch, small_dir, monkeypatch, recover):
    root = os.path.join(scratch, "ledger")
    rows = load_table(spark, small_dir, "post_ledger")
    n = rows.count()
    held = lambda: ledger_scan(spark, root, schemas.POST_LEDGER).count()
    folders = lambda: sum(f.startswith("rows-") for f in os.listdir(root))
    writes = [lambda: ledger_create(spark, rows, root), lambda: ledger_append(spark, rows, root),
              lambda: ledger_rewrite(spark, rows.limit(3), root)]
    for before, write, after in zip((0, n, 2 * n), writes, (n, 2 * n, 3), strict=True):
        cut_off(monkeypatch, write)
        assert held() == before
        if recover:
            whole = folders() - 1
            assert ledger_recovery(spark, root) == [] == ledger_recovery(spark, root)
            assert held() == before and folders() == whole
        write()
        assert held() == after
    if not recover:  # another process finds the leftovers, and leaves them where they are
        monkeypatch.setattr(ledgers, "_own_folders", set())
        left = ledger_recovery(spark, root)
        assert len(left) == 3 and all(os.path.isdir(path) for path in left)
        assert held() == 3


def test_log_knows_the_newest_time_and_named_batches(spark, scratch, small_dir):
    root = os.path.join(scratch, "ledger")
    rows = load_table(spark, small_dir, "post_ledger")
    assert ledger_newest(spark, root) == (False, None)
    n = rows.count()
    assert [ledger_append(spark, rows, root, name=name) for name in ("a", "a", "b")] == [n, 0, n]
    assert ledger_newest(spark, root) == (True, rows.agg(F.max("posted_at")).first()[0])
    with pytest.raises(ValueError):
        ledger_create(spark, rows, root)


def test_anti_join_is_null_safe_and_keeps_repeats(spark):
    cands = spark.createDataFrame([(1,), (None,), (2,), (2,)], "k int")
    ledger = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in new_rows(cands, ledger, ["k"]).collect()) == [2, 2]


def test_run_stamp_rules(spark, scratch):
    root = os.path.join(scratch, "runs")
    as_of = dt.datetime(2024, 6, 30, 18, 25)
    assert run_stamp(spark, root, "social", as_of, 0).count() == 1
    assert run_stamp(spark, root, "social", as_of, 0).count() == 1
    after = run_stamp(spark, root, "social", as_of, 5)
    assert after.count() == 2
    assert {r.check_time for r in after.collect()} == {dt.datetime(2024, 6, 30, 18)}


def test_latest_snapshot(spark):
    rows = [("a", "2024-01-15 09:00:00"), ("b", "2024-03-31 23:00:00"), ("c", "2024-03-31 23:00:00"),
            ("d", "Sheet1"), ("e", "2024-13-01 00:00:00"), ("f", "2024-03-31 23:00"), ("g", None)]
    df = spark.createDataFrame([(p, lbl) for p, lbl in rows], "packages string, sheet_label string")
    assert sorted(r.packages for r in latest_snapshot(df).collect()) == ["b", "c"]
    placeholders = spark.createDataFrame([("a", "Sheet1")], "packages string, sheet_label string")
    assert latest_snapshot(placeholders).count() == 0


def test_compaction_keeps_each_distinct_row_once(spark, scratch, odd_dir):
    root = os.path.join(scratch, "ledger")
    source = load_table(spark, odd_dir, "post_ledger")
    ledger_create(spark, source, root)
    counted = ledger_compaction(spark, root)
    after = ledger_scan(spark, root, schemas.POST_LEDGER)
    assert after.count() == source.distinct().count() == counted.count()
    assert counted.agg(F.sum("n_copies")).collect()[0][0] == source.count()
    assert after.exceptAll(source.distinct()).count() == 0


def test_review_file_round_trip(spark, scratch):
    # Invented rows with the awkward values a review sheet must carry.
    rows = [("b\ngeo", dt.datetime(2024, 1, 1), "ann", 'multi\nline "quoted"', "u2", "", None),
            ("a", dt.datetime(2024, 1, 2), "=cmd()", "+1 -2", "u1", "@x", "y"),
            ("a", dt.datetime(2024, 1, 1), None, "", "u3", None, " ")]
    df = spark.createDataFrame(rows, "packages string, posted_at timestamp, author string, text string, "
                                     "post_url string, credit string, approved string")
    back = {r.post_url: r for r in export_ledger_review(spark, df, os.path.join(scratch, "review")).collect()}
    assert [back[u].pos for u in ("u3", "u1", "u2")] == [1, 2, 3]
    assert back["u2"].text == 'multi\nline "quoted"' and back["u2"].credit == "" and back["u2"].approved is None
    assert back["u1"].author == "'=cmd()" and back["u1"].text == "'+1 -2" and back["u1"].credit == "'@x"
    assert back["u3"].author is None and back["u3"].text == "" and back["u3"].approved == " "
    assert back["u3"].posted_at == dt.datetime(2024, 1, 1)


def test_missing_path_error_is_not_swallowed(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch, "nothing")).collect()


def test_post_ingest_quarantines_invalid_rows_and_keeps_one_copy(spark, scratch):
    t0, t1 = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 1, 13)
    rows = [
        (1, t0, t1, "a", "hello", "u1", [], False, "en"),
        (1, t0, t1, "a", "hello", "u1", [], False, "en"),   # repeated fetch
        (2, t0, t0, "b", "same time", "u2", None, True, None),
        (None, t0, t1, "c", "no id", "u3", [], False, "en"),
        (4, None, t1, "d", "no time", "u4", [], False, "en"),
        (5, t0, t1, "e", " \t\n", "u5", [], False, "en"),
        (6, t0, t1, "f", None, "u6", [], False, "en"),
        (7, t1, t0, "g", "fetched early", "u7", [], False, "en"),
        (8, t0, None, "h", "never fetched", "u8", [], False, "en"),
    ]
    export = os.path.join(scratch, "export")
    spark.createDataFrame(rows, schemas.SOCIAL_POSTS).write.parquet(export)
    out = os.path.join(scratch, "ingested")
    kept = post_ingest(spark, export, out)
    assert kept.columns == ["post_id", "created_at", "fetched_at", "screen_name", "text", "status_url",
                            "is_retweet", "lang"]
    assert sorted(r.post_id for r in kept.collect()) == [1, 2, 8]
    quarantined = {(r.post_id, r.screen_name): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantined == {(None, "c"): "missing post_id", (4, "d"): "missing created_at",
                           (5, "e"): "blank text", (6, "f"): "blank text", (7, "g"): "fetched before created"}

