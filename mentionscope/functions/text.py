"""Text columns for the review sheet: wrapping, link cells, slugs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spacing runs collapsed before wrapping.
SPACING = r"[ \t\r\n]+"


def collapse_spacing(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, SPACING, " "))


def wrap_text(text: Column, width: int) -> Column:
    """Greedy fill: each line takes as many whole words as fit in ``width``
    characters; a longer word stands alone.  Lines are joined by newline."""
    flat = collapse_spacing(text)
    lines = F.regexp_replace(flat, rf"(.{{1,{width}}}|[^ ]+)(?: |$)", "$1\n")
    return F.regexp_replace(lines, r"\n$", "")


def strip_whitespace(text: Column) -> Column:
    """The text with every whitespace character removed: an identity that wrapping cannot change."""
    return F.regexp_replace(text, r"\s+", "")


def quote_formula_text(value: Column) -> Column:
    return F.replace(value, F.lit('"'), F.lit('""'))


def hyperlink(url: Column, label: Column) -> Column:
    """``=HYPERLINK("url", "label")`` with quotes doubled; NULL when a part is NULL."""
    return F.concat(F.lit('=HYPERLINK("'), quote_formula_text(url), F.lit('", "'),
                    quote_formula_text(label), F.lit('")'))


def profile_cell(name: Column, settings) -> Column:
    """A link to a maintainer's profile, labelled with the name."""
    return hyperlink(F.concat(F.lit(settings.people_base_url), person_slug(name)), name)


# Letters whose ASCII form is not their Unicode base letter.
_EXPANSIONS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "TH"}
_SINGLE = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ð": "d", "Ð": "D", "ı": "i", "ħ": "h", "Ħ": "H"}


def _latin_fold_table() -> tuple[str, str]:
    """(from, to) for ``translate``: every Latin letter with diacritics in
    U+00C0..U+024F whose canonical decomposition starts with an ASCII letter."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        if ch in _EXPANSIONS or ch in _SINGLE:
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    for ch, ascii_ch in _SINGLE.items():
        src.append(ch)
        dst.append(ascii_ch)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def fold_latin(text: Column) -> Column:
    """Latin letters with diacritics to ASCII; other characters unchanged."""
    out = text
    for ch, ascii_text in _EXPANSIONS.items():
        out = F.replace(out, F.lit(ch), F.lit(ascii_text))
    return F.translate(out, _FOLD_FROM, _FOLD_TO)


def person_slug(name: Column) -> Column:
    """URL-safe slug of a person name: folded to ASCII, spaces to '-', dots and quotes removed, case kept."""
    folded = fold_latin(name)
    # translate deletes the characters that have no counterpart: '.' and '"'.
    return F.translate(folded, ' ."', "-")
