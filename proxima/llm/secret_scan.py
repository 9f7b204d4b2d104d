"""Search for credentials in texts with an inverted index of trigrams.

Most rules can only match a text that holds certain three-letter strings. These are
derived from each rule's pattern as alternatives of trigrams that must all occur.
The postings of the trigrams in question are intersected per text, and only texts
left over are matched against the rule. A rule without such trigrams scans all
texts. Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import re
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import cut_lineage


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the stated group must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What may stand between the lines of a key that was quoted, indented or pasted into code.
_KEY_GAP = r"""(?:[\s"',>#*|]|\\+[nrt])"""
#: A private key up to its END line. Where that is missing, the key's headers, its long
#: runs of base64, and a last shorter line that holds nothing else.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    rf"(?:{_KEY_GAP}*+[A-Za-z0-9+/=]{{32,}}+)*+"
    r"""(?:(?:\r?\n|(?:\\+[rn])+|(?<=[A-Za-z0-9+/=]{32})\x20)[\x20\t"'>#*|]*+[A-Za-z0-9+/=]++(?=[\x20\t"',]*+(?:[\r\n\\]|\Z)))?+)"""
)

RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"(ghp_|gho_|ghu_|ghs_|ghr_|github_pat_|glpat-)[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"(sk_live_|rk_live_)[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]{2,12}://[^\s/:@]+:[^\s/:@]{3,}@"),
]

_GAP = "\0"
#: Alternatives that a pattern may expand to before its parts count as unknown.
_MOST_ALTERNATIVES = 64


def _expansions(parsed) -> set[str]:
    """The strings a parsed pattern matches, with a gap for every unknown part."""
    found = {""}
    for kind, value in parsed:
        if kind is parser.LITERAL:
            parts = {chr(value)}
        elif kind is parser.SUBPATTERN:
            parts = _expansions(value[3])
        elif kind is parser.BRANCH:
            parts = set().union(*map(_expansions, value[1]))
        elif kind is parser.AT:
            parts = {""}
        elif kind is parser.MAX_REPEAT and value[0]:
            parts = {x * value[0] + _GAP * (value[1] != value[0]) for x in _expansions(value[2])}
        elif kind is parser.MAX_REPEAT and value[1] == 1:
            parts = {"", *_expansions(value[2])}
        else:
            parts = {_GAP}
        found = {re.sub(f"{_GAP}+", _GAP, a + b) for a in found for b in parts}
        if len(found) > _MOST_ALTERNATIVES:
            found = {_GAP}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a text that matches ``pattern`` holds all
    trigrams of at least one of them. An empty list means that any text may match."""
    alternatives = {
        frozenset(part[i : i + 3] for part in text.lower().split(_GAP) for i in range(len(part) - 2))
        for text in _expansions(parser.parse(pattern))
    }
    if frozenset() in alternatives:
        return []
    least = [a for a in alternatives if not any(b < a for b in alternatives)]
    return sorted(sorted(a)[:60] for a in least)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings ``trigram``, ``text_key`` of the given trigrams over ``texts``
    (``text_key``, ``text``); capital letters count as small ones."""
    lower = texts.select("text_key", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lower.select(F.explode(present).alias("trigram"), "text_key")


def candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``text_key`` and ``kinds``, the rules with a trigram query that the text passes."""
    wanted = [
        (rule.kind, n, trigram, 1 << i, (1 << len(alternative)) - 1)
        for rule in rules
        for n, alternative in enumerate(trigram_query(rule.pattern))
        for i, trigram in enumerate(alternative)
    ]
    if not wanted:
        return texts.select("text_key", F.array().cast("array<string>").alias("kinds")).limit(0)
    row = lambda w: F.struct(
        F.lit(w[0]).alias("kind"), F.lit(w[1]).alias("n"), F.lit(w[3]).cast("long").alias("bit"), F.lit(w[4]).cast("long").alias("all")
    )
    trigrams = sorted({w[2] for w in wanted})
    needs = F.create_map(*(x for t in trigrams for x in (F.lit(t), F.array(*(row(w) for w in wanted if w[2] == t)))))
    return (
        trigram_postings(texts, trigrams)
        .select("text_key", F.explode(needs[F.col("trigram")]).alias("need"))
        .groupBy("text_key", "need.kind", "need.n", "need.all")
        .agg(F.bit_or("need.bit").alias("found"))
        .filter("found = all")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of one rule from left to right. The text between the matches
    gives their places, in code points."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    group = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(
        F.arrays_zip(whole.alias("whole"), group.alias("group")),
        F.split(text, rule.pattern, -1),
        lambda m, gap: F.struct(
            F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["group"]).alias("checked")
        ),
    )
    span = lambda at, m: F.struct(
        (at + m["gap"]).alias("start"), F.lit(order).alias("rank"), (at + m["gap"] + m["size"]).alias("end"), F.lit(rule.kind).alias("kind")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("spans"))
    return F.aggregate(
        F.filter(steps, lambda m: m["size"].isNotNull()),
        start,
        lambda seen, m: F.struct(
            (seen["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["checked"] >= rule.least, F.concat(seen["spans"], F.array(span(seen["at"], m)))).otherwise(seen["spans"]).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: for each match its ``start`` and ``end`` (code
    points, end exclusive), ``kind`` and the rule's ``rank``, sorted by start and rank.

    Matches of one rule don't overlap; those of different rules may. A null text
    counts as the empty one. Texts are told apart by their content, so null or
    repeated ids do no harm. An input column ``secrets`` is replaced."""
    names = [c for c in docs.columns if c != "secrets"]
    content = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(F.xxhash64(content).alias("text_key"), content.alias("text"))
    passed = cut_lineage(candidates(texts, rules)).select(F.col("text_key").alias("_key"), F.col("kinds").alias("_kinds"))
    rows = docs.select(*(docs[c] for c in names), content.alias("_text"), F.xxhash64(content).alias("_key"))
    rows = rows.join(broadcast_if_small(passed), "_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        may = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.rlike("_text", F.lit(rule.pattern))
        found.append(F.when(may, _spans(F.col("_text"), rule, order)).otherwise(none))
    return rows.select(*names, F.sort_array(F.concat(*found)).alias("secrets"))


def redact(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """``text`` with every stretch that ``secrets`` covers replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    gap = lambda seen, upto: F.substring(text, seen["at"] + 1, F.greatest(F.lit(0), upto - seen["at"]))
    return F.aggregate(
        secrets,
        start,
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] < seen["at"], seen["done"])
            .otherwise(F.concat(seen["done"], gap(seen, s["start"]), F.lit(mask)))
            .alias("done"),
        ),
        lambda seen: F.concat(seen["done"], gap(seen, F.length(text))),
    )
