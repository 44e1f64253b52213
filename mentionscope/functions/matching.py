"""Finding registry names and search terms in text.

A name occurs where it appears with exact case and does not touch a Unicode
letter, decimal digit or underscore on either side; every other character of a
name, a dot included, is literal.  Matches are leftmost-longest and do not
overlap.

Names are found by joins, so nothing that grows with the registry is put into
the plan.  A text is split into pieces: maximal runs of word characters and
single other characters.  Because word runs are maximal, a name that does not
touch a word character starts and ends on piece boundaries, so it occurs exactly
where the concatenation of some consecutive pieces equals the name (with one
extra check when the name itself starts or ends with a non-word character).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionscope.operators.sizing import broadcast_if_small

# Characters a match must not touch: Unicode letters, decimal digits, underscore.
WORD_CLASS = r"[\p{L}\p{Nd}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CLASS})"
NOT_BEFORE_WORD = rf"(?!{WORD_CLASS})"
# A pattern that never matches, for an empty list of terms.
MATCH_NOTHING = r"(?!)"


def _escape_char(ch: str) -> str:
    if ch.isalnum() or ch == "_":
        return ch
    return "\\x{%X}" % ord(ch)


def term_pattern(terms: Iterable[str]) -> str:
    """Regex finding any search term as a whole term, in any case."""
    cleaned = sorted({t for t in terms if t}, key=lambda t: (-len(t), t))
    if not cleaned:
        return MATCH_NOTHING
    alternatives = "|".join("".join(_escape_char(c) for c in t) for t in cleaned)
    return f"(?iu){NOT_AFTER_WORD}(?:{alternatives}){NOT_BEFORE_WORD}"


def has_term(text: Column, pattern: str) -> Column:
    """Whether ``text`` contains a search term; NULL text gives false."""
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))


# A filter of this many bits says which pieces can start a name; it has this size for every registry.
FILTER_WORDS = 256
PIECES = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]"
IS_WORD_PIECE = r"^[\p{L}\p{Nd}_]"


class NameTable:
    """Registry names prepared for matching: (name, n_pieces, first_piece, edge flags)."""

    def __init__(self, names: DataFrame, max_pieces: int, slots: Iterable[int]):
        self.names = names
        self.max_pieces = max_pieces
        self.bits = [0] * FILTER_WORDS
        for slot in slots:
            # Bit 63 is the sign of a BIGINT.
            self.bits[slot // 64] |= 1 << slot % 64 if slot % 64 < 63 else -(1 << 63)

    def may_start(self, piece: Column) -> Column:
        """True for every piece that starts a name, and for few others unless names are very many."""
        slot = _filter_slot(piece)
        word = F.get(F.lit(self.bits), F.shiftright(slot, 6).cast("int"))
        return F.getbit(word, F.pmod(slot, F.lit(64)).cast("int")) == 1


def _filter_slot(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(64 * FILTER_WORDS))


def name_table(tracked: DataFrame, name_col: str = "name") -> NameTable:
    pieces = F.regexp_extract_all(F.col("name"), F.lit(PIECES), 0)
    names = (tracked.select(F.trim(F.col(name_col)).alias("name")).where(F.col("name") != "").distinct()
             .select("name", F.size(pieces).alias("n_pieces"), pieces[0].alias("first_piece"),
                     (~F.col("name").rlike(r"^[\p{L}\p{Nd}_]")).alias("open_start"),
                     (~F.col("name").rlike(r"[\p{L}\p{Nd}_]$")).alias("open_end")))
    slot = _filter_slot(F.col("first_piece"))
    top, slots = names.agg(F.max("n_pieces"), F.collect_set(slot)).collect()[0]
    return NameTable(names, int(top or 0), slots)


def joined_matches(rows: DataFrame, keys: list[str], text_col: str, table: NameTable) -> DataFrame:
    """(keys..., matches): each text's leftmost-longest matches in order, as array<struct<j, name>>.

    ``rows`` must hold one row per key.  Only texts with at least one match are
    returned; callers join the result back to their rows.
    """
    if table.max_pieces == 0:
        return rows.select(*keys, F.array().cast("array<struct<j:int,name:string>>").alias("matches")).limit(0)
    width = table.max_pieces
    split = rows.select(*keys, F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(PIECES), 0)
                        .alias("pieces"))
    # Most pieces start no name; a few bits tell so before anything is built for them.  Pieces are tried as rows of their
    # own, which Spark compiles, and the outer form keeps it from splitting every text once more to look for empty ones.
    starts = split.select(*keys, "pieces", F.posexplode_outer("pieces").alias("j", "first_piece"))
    starts = starts.where(F.col("first_piece").isNotNull() & table.may_start(F.col("first_piece")))
    # Per start: the piece before it and a window of the pieces from it on, one longer than
    # the longest name so that the piece after a candidate is always known.  A text thus
    # costs its length times the name width, not its length squared.
    starts = starts.select(*keys, "j", "first_piece", F.when(F.col("j") > 0, F.get("pieces", F.col("j") - 1)).alias("before"),
                           F.slice("pieces", F.col("j") + 1, width + 1).alias("ahead"))
    # Only the lengths that names with this first piece have are tried.
    firsts = broadcast_if_small(table.names.groupBy("first_piece").agg(F.collect_set("n_pieces").alias("lengths")))
    spans = starts.join(firsts, "first_piece")
    cands = spans.select(*keys, "j", "before", "ahead", F.explode("lengths").alias("m")).where(F.col("m") <= F.size("ahead"))
    cands = cands.select(*keys, "j", "m", "before",
                         F.array_join(F.slice("ahead", 1, F.col("m")), "").alias("name"),
                         F.when(F.col("m") < F.size("ahead"), F.element_at("ahead", F.col("m") + 1)).alias("after"))
    hits = cands.join(broadcast_if_small(table.names.select("name", "open_start", "open_end")), "name")
    word = lambda c: F.coalesce(c.rlike(IS_WORD_PIECE), F.lit(False))
    hits = hits.where(~(F.col("open_start") & word(F.col("before"))) & ~(F.col("open_end") & word(F.col("after"))))
    # Spans sorted by start, longest first at a start: the greedy pass takes the first span at
    # or after the end of the previous match, so one grouping per text does leftmost-longest.
    per_text = hits.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("j", (-F.col("m")).alias("neg_m"), "name"))).alias("spans"))
    start = F.struct(F.lit(0).alias("free"), F.array().cast("array<struct<j:int,name:string>>").alias("out"))
    greedy = F.aggregate(
        "spans", start,
        lambda acc, s: F.when(s["j"] >= acc["free"], F.struct(
            (s["j"] - s["neg_m"]).alias("free"),
            F.concat(acc["out"], F.array(F.struct(s["j"].cast("int").alias("j"), s["name"].alias("name"))))
            .alias("out"))).otherwise(acc),
        lambda acc: acc["out"])
    return per_text.select(*keys, greedy.alias("matches"))
