"""Parameters of one monitoring deployment.

Nothing about the monitored organisation is hard-coded in the operators; the
jobs read it from a :class:`MonitorSettings`.  ``DEFAULT_SETTINGS`` describes
the organisation whose archives ship with the sample tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class MonitorSettings:
    # Organisation keyword searched as a substring in blog titles and bodies.
    keyword: str = "fernhollow"
    # Terms of the social search; a term matches as a whole term in any case.
    search_terms: tuple[str, ...] = ("#fernstats", "fernhollow", "PKGHUB")
    # Accounts whose posts are never reported (whole handle, any case).
    deny_authors: tuple[str, ...] = ("PkgWatchFeed", "releases_mirror", "Org_Announce")
    # Registry names never reported (exact, case-sensitive).
    deny_packages: tuple[str, ...] = ()
    # "Now" of a run, always passed explicitly so that reruns are reproducible. It carries its time zone:
    # Spark would read a time without one in the zone of the machine that plans the job.
    as_of: dt.datetime = dt.datetime(2024, 6, 30, 18, tzinfo=dt.timezone.utc)
    # First social run looks back this many days.
    social_lookback_days: int = 7
    # Blog scans look back this many days on every run.
    blog_lookback_days: int = 60
    # Result cap of the social search.
    search_cap: int = 18000
    # Wrap widths for the review sheet.
    post_wrap_width: int = 40
    title_wrap_width: int = 80
    # Link targets used in review cells and drafts.
    social_base_url: str = "https://social.example/"
    docs_base_url: str = "https://docs.example.org/"
    people_base_url: str = "https://people.example/"
    # Hashtag added to every draft.
    hashtag: str = "#fernstats"
    # Streaming: how far behind the newest post a late post may arrive.
    stream_delay: str = "1 day"
    # Months scanned by a full blog backfill (first day of each month).
    backfill_start: dt.date = dt.date(2023, 11, 1)
    backfill_end: dt.date = dt.date(2024, 6, 1)


DEFAULT_SETTINGS = MonitorSettings()
