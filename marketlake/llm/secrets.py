"""Finding credentials in texts with one automaton for all rules, and masking them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.automaton import Automaton, mirrored, parse, shortest
from marketlake.sources.files import read_source


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose length from ``value`` on is under ``least`` are dropped.

    ``value`` is the expression of what comes before the measured part ("" measures all).
    """
    kind: str
    pattern: str
    least: int = 1
    value: str = ""


def any_case(word: str) -> str:
    """An expression for a word with letters in either case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_NAME = "(" + "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key"))) + ")"
_ASSIGN = _NAME + r"""["']?\x20*[:=]\x20*["']?"""

# Named values, cloud access ids and long hexadecimal runs, then the public formats of common
# services' keys. A run of hexadecimal digits always extends as far as it can, so asking for 16 in
# the expression drops exactly the shorter runs.
BASE_RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]+", 12, _ASSIGN),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", "AIza[0-9A-Za-z_-]+", 39),
    Rule("stripe", "[rs]k_live_[0-9a-zA-Z]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """Finds each rule's leftmost, longest, non-overlapping matches in one pass over a text's bytes.

    The combined automaton of all rules reads every byte once. Where a rule first matches, the
    rule's mirrored automaton goes back to where the match begins and its own automaton on to where it
    ends; the pass itself never turns back. Rules must be such that no match holds an earlier-ending
    match of the same rule that begins later.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        trees = [parse(r.pattern) for r in rules]
        self.rules, self.all = rules, Automaton(map(shortest, trees), anywhere=True)
        self.forward = [Automaton([t], anywhere=False) for t in trees]
        self.backward = [Automaton([mirrored(t)], anywhere=False) for t in trees]
        self.before = [Automaton([parse(r.value)], anywhere=False) if r.value else None for r in rules]

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Matches as (start, rule's number, end) in bytes, in order."""
        table, first, accepts, state = self.all.table, self.all.first_accepting, self.all.accepts, self.all.start
        found, resume = [], [0] * len(self.rules)
        for at, c in enumerate(data.translate(self.all.classes), 1):
            state = table[state + c]
            if state >= first:
                for rule in accepts[state]:
                    if at > resume[rule]:
                        backward = self.backward[rule]
                        back = backward.longest(data[resume[rule]:at][::-1].translate(backward.classes))
                        if back > 0:
                            start = at - back
                            resume[rule] = end = start + self._length(self.forward[rule], data, start)
                            before = self.before[rule]
                            value = start + (self._length(before, data, start) if before else 0)
                            if end - value >= self.rules[rule].least:
                                found.append((start, rule, end))
        return sorted(found)

    @staticmethod
    def _length(automaton: Automaton, data: bytes, start: int) -> int:
        """Length of the longest match from ``start``, reading on in growing steps."""
        size = 256
        while (n := automaton.longest(data[start:start + size].translate(automaton.classes))) == size:
            size *= 4
        return n

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Matches as (kind, start, end) in code points, end exclusive, by start and then rule."""
        data, at, chars, result = text.encode(), 0, 0, []
        for start, rule, end in self.byte_spans(data):
            chars, at = chars + len(data[at:start].decode()), start
            result.append((self.rules[rule].kind, chars, chars + end - start))  # matches are single-byte
        return result


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The scanner of a rule set, compiled once per Python worker."""
    return Scanner(rules)


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs(doc_id, text)`` with ``spans``: an array of (kind, start, end) in code points per document.

    Whole texts are read; a NULL or empty text has no spans. Each row is scanned on its own, so
    repeated rows give repeated results.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = scanner(rules)
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scan.spans(t or "")] for t in batch])

    return docs.select("doc_id", spans("text").alias("spans"))


def secret_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts and a checksum for the base kinds, and all places."""
    order = F.array(*[F.lit(r.kind) for r in RULES])
    base = F.filter("spans", lambda s: F.array_position(order, s["kind"]) <= len(BASE_RULES))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_source(spark, source_dir, "documents")).select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """A text with each run of overlapping spans replaced by its first kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with their secrets masked and ``n_chars`` of the new text; a NULL text stays NULL."""
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = scanner(rules)
        for batch in texts:
            yield batch.map(lambda t: t and mask(t, scan.spans(t)))

    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.char_length("text").cast("long"))
