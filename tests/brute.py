"""Plain-Python versions of the matching and social rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata


def is_word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def find_names(text: str | None, names: list[str]) -> list[str]:
    """Leftmost-longest, non-overlapping whole-name matches, distinct in first-seen order."""
    if not text:
        return []
    cleaned = sorted({n.strip() for n in names if n and n.strip()}, key=len, reverse=True)
    found: list[str] = []
    i = 0
    while i < len(text):
        if i > 0 and is_word_char(text[i - 1]):
            i += 1
            continue
        hit = None
        for name in cleaned:
            end = i + len(name)
            if text.startswith(name, i) and (end == len(text) or not is_word_char(text[end])):
                hit = name
                break
        if hit is None:
            i += 1
        else:
            if hit not in found:
                found.append(hit)
            i += len(hit)
    return found


def first_name(text: str | None, names: list[str]) -> str | None:
    found = find_names(text, names)
    if not found:
        return None
    # The first match in the text is the first element: matching is left to right.
    return found[0]


def has_term(text: str | None, terms: list[str]) -> bool:
    if not text:
        return False
    low = text.lower()
    for term in terms:
        t = term.lower()
        start = low.find(t)
        while start >= 0:
            end = start + len(t)
            before_ok = start == 0 or not is_word_char(text[start - 1])
            after_ok = end == len(text) or not is_word_char(text[end])
            if before_ok and after_ok:
                return True
            start = low.find(t, start + 1)
    return False


def nearest_second(ts: dt.datetime) -> dt.datetime:
    return (ts + dt.timedelta(microseconds=500_000)).replace(microsecond=0)


def greedy_wrap(text: str, width: int) -> str:
    words = text.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    lines: list[str] = []
    line = ""
    for word in words:
        if not line:
            line = word
        elif len(line) + 1 + len(word) <= width:
            line += " " + word
        else:
            lines.append(line)
            line = word
    if line:
        lines.append(line)
    return "\n".join(lines)


DENY_AUTHORS = {"pkgwatchfeed", "releases_mirror", "org_announce"}
SEARCH_TERMS = ["#fernstats", "fernhollow", "PKGHUB"]


def social_first_run(posts, registry, ledger, runs, as_of: dt.datetime, lookback_days: int = 7) -> dict:
    """post_url -> (packages, posted_at, author, text, credit) for one social run; inputs are row dicts."""
    names = [r["package_name"] for r in registry]
    first_maint: dict = {}
    for r in registry:
        key = (r["package_name"] or "").strip()
        if key and key not in first_maint:
            first_maint[key] = r["maintainer"]
    stamps = [r["posted_at"] for r in ledger if r["posted_at"] is not None]
    stamps += [r["check_time"] for r in runs if r["pipeline"] == "social" and r["check_time"] is not None]
    cutoff = max(stamps) if stamps else as_of - dt.timedelta(days=lookback_days)
    best: dict = {}
    for p in posts:
        if p["is_retweet"] or not (cutoff <= p["created_at"] <= as_of):
            continue
        if p["screen_name"] is not None and p["screen_name"].lower() in DENY_AUTHORS:
            continue
        if not has_term(p["text"], SEARCH_TERMS):
            continue
        found = find_names(p["text"], names)
        if not found:
            continue
        if p["status_url"] in best and best[p["status_url"]][0] <= p["post_id"]:
            continue
        credit = []
        for name in found:
            m = first_maint.get(name)
            if m is not None and m not in credit:
                credit.append(m)
        best[p["status_url"]] = (p["post_id"], "\n".join(found), nearest_second(p["created_at"]),
                                 p["screen_name"], greedy_wrap(p["text"], 40), " and ".join(credit) if credit else None)
    seen = {(r["packages"], r["posted_at"]) for r in ledger}
    return {url: v[1:] for url, v in best.items() if (v[1], v[2]) not in seen}
