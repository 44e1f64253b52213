"""Finding passwords, keys and tokens in whole texts.

A rule is a lead (the words or the prefix that give a secret away) and the characters of the
secret's value, with a least length. All rules are compiled into one automaton that reads each
byte of a text once and tells whether any line of it can hold a secret. Only texts and lines
where it does are looked at again, to place the spans. No rule crosses a line break, but for private keys: their span goes
on over the lines of the key to its END line, or to the last line of base64 if there is none.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.automaton import compile_patterns
from mentionscope.llm.rows import map_batches, read_table


@dataclass(frozen=True)
class Rule:
    """lead, then as many characters of `value` as there are; kept if those are `least` or more."""

    kind: str
    lead: str
    value: str
    least: int
    any_case: bool = False
    more_lines: str | None = None  # the span takes in the lines after it that match this, white space around them aside
    last_line: str | None = None  # and ends with a line that begins with this


BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
]
MORE_RULES = [
    Rule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KE", "Y", 1,
         more_lines=r"[A-Za-z0-9+/]*=*|(Proc-Type|DEK-Info): .*", last_line="-----END [A-Z0-9 ]*PRIVATE KEY-----"),
    Rule("code_host", "(gh[oprsu]_|glpat-)", "[A-Za-z0-9_-]", 20),
    Rule("chat", "xox[abeprs]-", "[A-Za-z0-9-]", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
]

Span = tuple[str, int, int]

#: Most leads are shorter than this many bytes, or fail before.
LONG_LEAD = 16


def build_scanner(rules: list[Rule]) -> Callable[[], Callable[[bytes], list[Span]]]:
    """Compile the rules. What is returned can be sent to tasks, which call it once for their scanner."""
    # A lead and one character are hint enough; counting on would need states for every mixture of leads.
    hint = compile_patterns([f"{r.lead}{r.value}{{{1 if r.lead else r.least}}}" for r in rules],
                            [r.any_case for r in rules], anywhere=True)
    leads = compile_patterns([r.lead for r in rules], [r.any_case for r in rules])
    values = [compile_patterns([r.value], [False]) for r in rules]
    blocks = {r.kind: (re.compile(r.more_lines.encode()), re.compile(r.last_line.encode()))
              for r in rules if r.more_lines and r.last_line}
    members = [frozenset(b for b in range(256) if v.accepts[v.moves[0, b]]) for v in values]

    def scanner() -> Callable[[bytes], list[Span]]:
        start, rows = hint.rows()[0], leads.rows()
        hits = hint.accepts.tolist()
        ends = [[i for i in range(len(rules)) if bits >> i & 1] for bits in leads.accepts.tolist()]

        def spans_of(line: bytes) -> list[Span]:
            """Leftmost matches of each rule that do not overlap, found from the line's first byte on."""
            found, free, size = [], [0] * len(rules), len(line)
            # Two scans in one state at one place go on alike. Long ones leave a trail, so that no part of a line is
            # scanned more often than there are states.
            trail: dict[tuple[int, int], dict[int, int]] = {}
            for begin in range(size):
                state, at, lead_end = rows[0], begin, {}
                while True:
                    for i in ends[state[256]]:
                        lead_end[i] = at
                    if at == size:
                        break
                    state = state[line[at]]
                    if state[256] == leads.dead:
                        break
                    at += 1
                    if at - begin >= LONG_LEAD:
                        known = trail.setdefault((at, id(state)), lead_end)
                        if known is not lead_end:
                            lead_end |= {i: end for i, end in known.items() if end >= at}
                            break
                for i, end in lead_end.items():
                    if free[i] <= begin and end < size and line[end] in members[i]:
                        value = end
                        while end < size and line[end] in members[i]:
                            end += 1
                        free[i] = end
                        if end - value >= rules[i].least:
                            found.append((rules[i].kind, begin, end))
            return found

        def scan(text: bytes) -> list[Span]:
            if not hits[reduce(getitem, text, start)[256]]:
                return []
            found, offset, block = [], 0, None
            for line in text.split(b"\n"):
                if block is not None:
                    kind, first, _ = found[block]
                    more, last = blocks[kind]
                    content = line.strip()
                    closing = last.match(content)
                    body = closing or more.fullmatch(content)
                    if body and content:
                        indent = len(line) - len(line.lstrip())
                        found[block] = (kind, first, offset + indent + len(body[0].decode()))
                    if closing or not body:
                        block = None
                if hits[reduce(getitem, line, start)[256]]:
                    for kind, begin, end in spans_of(line):
                        first = offset + len(line[:begin].decode())
                        found.append((kind, first, first + end - begin))
                        if kind in blocks:
                            block = len(found) - 1
                offset += len(line.decode()) + 1
            return found

        return scan

    return scanner


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document: doc_id and `secrets`, an array of (kind, start, end) in code points.

    Ordered by start, then by the order of the rules. Null and empty texts have none."""
    rules = rules or BASE_RULES + MORE_RULES
    scanner, rank = build_scanner(rules), {r.kind: i for i, r in enumerate(rules)}
    secrets = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner()
        for batch in batches:
            found = [sorted(scan(x.as_buffer().to_pybytes()) if x.is_valid else [], key=lambda s: (s[1], rank[s[0]]))
                     for x in batch["text"].cast(pa.binary())]
            rows = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], secrets)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).transform(
        map_batches, scan_batches, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind, a digest of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    basic = F.array(*[F.lit(r.kind) for r in BASE_RULES])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: F.array_contains(basic, s["kind"]))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
