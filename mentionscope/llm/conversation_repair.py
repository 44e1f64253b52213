"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; then user and assistant take turns, and the assistant has the
last word. Turns are kept, get another role or are deleted, and empty ones are inserted. The audit of a
repair names its edits in order: K, R, D and I.

What matters of a turn is its role and its fault, so a conversation is a short string of few letters, and many
conversations are equal. Re-Pair finds the pairs of letters that are most common in all of them and makes a rule
of each, in turns, so a rule stands for ever longer stretches. A rule has one matrix: for every state before and after
its stretch the least cost, and the audit put together from those of its two halves. Costs add up and the least
counts (a min-plus product), so rules are evaluated once, bottom-up, and every conversation multiplies the few that it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionscope.llm.rows import map_batches
from mentionscope.operators.persist import freeze

RETYPE, DELETE, INSERT, OPEN_END = 2, 3, 2, 1
#: Rounds of pairing, at most RULES_PER_ROUND new rules each. A rule is worth it from FEWEST_PAIRS uses on.
ROUNDS, RULES_PER_ROUND, FEWEST_PAIRS = 12, 4, 2
#: Turn numbers that are put together first, so that no row gathers a whole conversation turn by turn.
STRETCH = 1000
#: Results kept by a task, for conversations that are equal up to their texts.
KNOWN = 4096

SPACE = " \t\n\v\f\r"
#: A letter for each initial of a role (others last) and fault (none, open end, blank, repeated).
_LETTERS = "ABCDEFGHIJKLMNOP"
_INITIAL = str.maketrans(_LETTERS, "ssssuuuuaaaaoooo")
_FAULT = str.maketrans(_LETTERS, "-tbd" * 4)
#: Turns as the repair sees them: in capitals with an open end; x has to go.
_MOVES = "sSxxuUxxaAxxoOxx"

#: States: nothing yet, after the system, the user or the assistant turn. An audit ends in the first or the last.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ROLES = {"u": "user", "a": "assistant"}

Matrix = list[list[tuple[int, str] | None]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest way through both stretches; of equally cheap ones the first in ASCII order.

    Audits of equal cost for one cell never begin with one another, so the order survives what is added to them."""
    return [[min(((a[0] + b[0], a[1] + b[1]) for middle in _STATES
                  if (a := first[start][middle]) and (b := second[middle][end])), default=None)
             for end in _STATES] for start in _STATES]


def _steps(moves: list[tuple[int, int, int, str]]) -> Matrix:
    return [[min(((cost, edit) for a, b, cost, edit in moves if (a, b) == (start, end)), default=None)
             for end in _STATES] for start in _STATES]


_STAY = [(s, s, 0, "") for s in _STATES]
_ONE_INSERT = _steps(_STAY + [(s, t, INSERT, "I") for (s, role), t in _NEXT.items() if role in _ROLES])
#: From one state to any other takes two insertions at most.
INSERTS = product(_ONE_INSERT, _ONE_INSERT)


def turn_matrix(move: str) -> Matrix:
    """All ways to treat one turn, after insertions before it."""
    edits = [(s, s, DELETE, "D") for s in _STATES]
    if move != "x":
        extra = OPEN_END if move.isupper() else 0
        edits += [(s, t, extra, "K") for (s, role), t in _NEXT.items() if role == move.lower()]
        edits += [(s, t, extra + RETYPE, "R") for (s, role), t in _NEXT.items() if role in _ROLES]
    return product(INSERTS, _steps(edits))


class Grammar:
    """Rules in the order they were found, and the matrix of every letter."""

    def __init__(self) -> None:
        self.rules: list[tuple[str, str]] = []
        self.matrices = {move: turn_matrix(move) for move in set(_MOVES)}

    def add(self, pair: str) -> str:
        """A new letter for a pair of letters."""
        letter = chr(0x100 + len(self.rules))
        self.rules.append((pair, letter))
        self.matrices[letter] = product(self.matrices[pair[0]], self.matrices[pair[1]])
        return letter

    def cheapest(self, moves: str) -> tuple[int, str]:
        """Cost and audit of the cheapest repair of a conversation."""
        for pair, letter in self.rules:
            moves = moves.replace(pair, letter)
        parts = [self.matrices[letter] for letter in moves]
        while len(parts) > 1:  # in pairs, so that long audits are copied few times
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ended = product(parts[0], INSERTS) if parts else INSERTS
        return min(cell for cell in (ended[0][0], ended[0][3]) if cell)


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Re-Pair over the column `moves`. Equal conversations are counted once; only pairs of letters reach the driver.

    The pairs of one round have no letter in common, so it does not matter which is replaced first."""
    grammar = Grammar()
    texts = freeze(sequences.groupBy("moves").agg(F.count("*").alias("n")))
    for _ in range(ROUNDS):
        letters = texts.select("n", F.filter(F.split("moves", ""), lambda x: x != "").alias("x")).where(F.size("x") > 1)
        pairs = letters.select("n", F.explode(F.zip_with(
            F.slice("x", F.lit(1), F.size("x") - 1), F.slice("x", F.lit(2), F.size("x") - 1), lambda a, b: F.concat(a, b))).alias("pair"))
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_PAIRS)
        chosen: list[str] = []
        for row in counts.orderBy(F.desc("n"), "pair").limit(16 * RULES_PER_ROUND).collect():
            if len(chosen) < RULES_PER_ROUND and not set(row.pair) & set("".join(chosen)):
                chosen.append(row.pair)
        if not chosen:
            break
        moves = F.col("moves")
        for pair in chosen:
            moves = F.replace(moves, F.lit(pair), F.lit(grammar.add(pair)))
        texts = texts.select(moves.alias("moves"), "n")
    return grammar


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with what tells equal ones (`same`) and with nulls in role and text as one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("same"))


def _in_order(turn: str) -> Column:
    """Turn numbers in order, nulls first."""
    return F.struct(F.col(turn).isNotNull().alias("known"), F.col(turn).alias("turn"))


def conversation_letters(turns: DataFrame) -> DataFrame:
    """conv_id, letters (one per turn, in order), gaps. Turns with equal numbers go by a hash of role and text."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    initial = F.when(F.col("role") == "", 4).otherwise(initial)
    # Repeats of a turn are one row from here on, however many there are.
    cells = (_marked(turns).select("conv_id", "turn", "same", initial.alias("role"), (last == "").alias("blank"),
                                   (~last.isin(".", "!", "?")).alias("open"))
             .groupBy("conv_id", "turn", "same", "role", "blank", "open").agg(F.count("*").cast("int").alias("n")))
    key = F.struct("conv_id", "same")
    firsts = cells.groupBy(key.alias("key")).agg(F.min(_in_order("turn")).alias("first"))
    rows = cells.join(firsts, key == F.col("key"))
    fault = F.when(F.col("blank"), 2).when(_in_order("turn") > F.col("first"), 3).when(F.col("open"), 1).otherwise(0)
    letter = lambda fault: F.char(4 * F.col("role") - 4 + ord("A") + fault)
    again = F.repeat(letter(F.when(F.col("blank"), 2).otherwise(3)), F.col("n") - 1)
    part = F.struct("turn", "same", F.concat(letter(fault), again).alias("letters"))
    stretches = (rows.groupBy("conv_id", F.floor(F.col("turn") / STRETCH).alias("stretch"))
                 .agg(F.array_sort(F.collect_list(part)).alias("parts")))
    text = lambda parts: F.array_join(F.transform(parts, lambda x: x["letters"]), "")
    numbers = F.array_compact(F.array_distinct(F.transform("parts", lambda x: x["turn"])))
    stretches = stretches.select("conv_id", F.struct(F.col("stretch").isNotNull().alias("known"), "stretch", text("parts").alias("letters"))
                                 .alias("part"), F.size(numbers).alias("turns"), F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    return stretches.groupBy("conv_id").agg(text(F.array_sort(F.collect_list("part"))).alias("letters"), gaps)


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of the cheapest repair.

    A turn's first fault counts: nothing but white space, said before in the conversation, or no full stop,
    exclamation or question mark at its end. `illegal` counts neighbours whose roles do not follow each other.
    A null role or text counts as one space, null turn numbers come first, and null conv_ids are one conversation."""
    rows = freeze(conversation_letters(turns))
    grammar = learn_grammar(rows.select(F.translate("letters", _LETTERS, _MOVES).alias("moves")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(KNOWN)
        def result(letters: str) -> tuple:
            faults, roles = letters.translate(_FAULT), letters.translate(_INITIAL)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
            cost, audit = grammar.cheapest(letters.translate(str.maketrans(_LETTERS, _MOVES)))
            return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit

        for batch in batches:
            # Long conversations are rarely equal, and would fill the memory.
            found = [(result if len(x) < STRETCH else result.__wrapped__)(x) for x in batch["letters"].to_pylist()]
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(5)]
            audits = pa.array([row[5] for row in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *columns, audits],
                                             ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(rows.select("conv_id", "gaps", "letters"), judge, f"conv_id {kind}, gaps long, blank long, duplicate long, "
                       "truncated long, illegal long, cost long, audit string")


_TURN_COLUMNS = ["conv_id", "place", "turn", "role", "text"]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns that follow each audit. Only the audit and one batch are held."""
    conv, audit, at, role, place = None, "", 0, "", 0
    kind = pa.null()

    def emit(turn: int | None, new: str | None, text: str) -> tuple:
        nonlocal role, place
        role = new or ("assistant" if role[:1] == "u" else "user")
        place += 1
        return conv, place, turn, role, text

    def inserted() -> Iterator[tuple]:
        nonlocal at
        while audit[at : at + 1] == "I":
            at += 1
            yield emit(None, None, "")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (kind, pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], _TURN_COLUMNS)

    for batch in batches:
        kind, rows = batch["conv_id"].type, []
        for owner, edits, turn, own, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "turn", "role", "text")), strict=True):
            if edits is not None:
                conv, audit, at, role, place = owner, edits, 0, "", 0
                rows.extend(inserted())
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                rows.append(emit(turn, own if edit == "K" else None, text))
            rows.extend(inserted())
        yield table(rows)


def _edited(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """Each conversation's audit, then its turns in order, all in one partition."""
    audits = judged.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("turn", "long"), ("same", "long"), ("role", "string"), ("text", "string"))))
    rows = _marked(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "same", "role", "text")
    return audits.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "same").drop("same")


def repair_conversations(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns after the edits of `judge_conversations`: conv_id, place (from 1), turn (null if inserted), role, text."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(_edited(turns, judged), _apply, f"conv_id {kind}, place long, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, kind = None, None, None
    for batch in _apply(batches):
        kind, done = batch["conv_id"].type, []
        for owner, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if place == 1:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = owner, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repaired_digests(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the repaired `role:text` lines, for conversations that keep a turn.

    A digest needs its lines in order, so a conversation is streamed by one task; nothing of it is held."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(_edited(turns, judged), _digest, f"conv_id {kind}, repaired_sha256 string")
