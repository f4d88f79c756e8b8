"""Search for secrets in texts, with an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query over trigrams that every match
must contain.  The index lists, for each trigram that some rule asks for, the
documents that hold it.  Intersecting these lists leaves few documents to search
with the pattern itself.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import store


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]+", 0, 32),
)
# Published formats of well-known services' keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + SERVICE_RULES

# A query is a list of clauses that must all hold; a clause lists alternative sets of trigrams.
Clause = list[frozenset[str]]
_MAX_SPELLINGS = 32


def _spellings(item: tuple) -> set[str] | None:
    """All texts that a small part of a pattern can match, or None if there are too many."""
    kind, value = item
    name = str(kind)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if name == "SUBPATTERN":
        return _sequence_spellings(value[-1])
    if name == "BRANCH":
        found = [_sequence_spellings(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if name == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
        found = _sequence_spellings(value[2])
        return None if found is None else found | {""}
    return None


def _sequence_spellings(items: object) -> set[str] | None:
    found = {""}
    for item in items:
        part = _spellings(item)
        if part is None or len(found) * len(part) > _MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams, in lower case, that every match of ``pattern`` contains; empty if none is certain."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if run and min(map(len, run)) >= 3:
            clauses.append([frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in sorted(run)])

    run = {""}
    for item in patterns.parse(pattern):
        part = _spellings(item)
        if part is None or len(run) * len(part) > _MAX_SPELLINGS:
            close(run)
            run = part if part is not None else {""}
        else:
            run = {a + b for a in run for b in part}
    close(run)
    return clauses


def _trigrams(queries: list[list[Clause]]) -> list[str]:
    return sorted({t for clauses in queries for clause in clauses for option in clause for t in option})


def trigram_postings(keyed: DataFrame, trigrams: list[str]) -> DataFrame:
    """Rows (``trigram``, ``key``) for each of the trigrams that a text holds in any case."""
    lowered = keyed.select("key", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("key", F.explode(held).alias("trigram"))


def _all(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, parts)


def _any(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, parts)


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Intersect the posting lists: per document, the ``rules`` whose query it satisfies."""
    trigrams = _trigrams(list(queries.values()))
    place = {t: i for i, t in enumerate(trigrams)}
    held = postings.groupBy("key").agg(*[F.bool_or(F.col("trigram") == t).alias(f"t{i}") for i, t in enumerate(trigrams)])
    fits = [F.when(_all([_any([_all([F.col(f"t{place[t]}") for t in sorted(option)]) for option in clause]) for clause in clauses]), F.lit(kind))
            for kind, clauses in queries.items()]
    return held.select("key", F.array_compact(F.array(*fits)).alias("rules")).filter(F.size("rules") > 0)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches of a rule, leftmost first and without overlap, as (start, order, end) in characters."""
    pattern = F.lit(rule.pattern)
    whole, part = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    # Each step adds the text before a match and the match itself to the position.
    steps = F.arrays_zip(F.transform(whole, F.length).alias("size"), F.transform(F.slice(gaps, 1, F.size(whole)), F.length).alias("gap"),
                         F.transform(part, F.length).alias("part"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + step["size"]).alias("end"))
        found = F.when(step["part"] >= rule.min_chars, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct((start + step["size"]).alias("at"), found.alias("found"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda state: state["found"])
    return F.when(F.rlike(text, _long_enough(rule)), walked).otherwise(empty)


def _long_enough(rule: SecretRule) -> Column:
    """A cheap test that any long enough match passes."""
    if rule.group == 0 and rule.pattern.endswith("]+"):
        prefix = len(rule.pattern[:rule.pattern.rindex("[")])
        return F.lit(f"{rule.pattern[:-1]}{{{max(1, rule.min_chars - prefix)},}}")
    return F.lit(rule.pattern)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, in place of a column of that name.

    ``secrets`` lists (kind, start, end) of every match that is long enough, by
    start and then in the order of ``rules``; positions count characters and the end
    is exclusive.  Matches of one rule don't overlap, and one that is too short
    still uses up its text.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "secrets")])
    # The key only has to bring a text to its entry in the index; a text that shares it is searched in vain.
    keyed = docs.select(rest.alias("doc"), F.col(text_col).alias("given"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("key"))
    if indexed:
        postings = store(trigram_postings(keyed.select("key", "text"), _trigrams(list(indexed.values()))), "trigram-postings")
        found = store(candidates(postings, indexed), "secret-candidates")
        keyed = keyed.join(found, "key", "left")
    else:
        keyed = keyed.withColumn("rules", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    each = [F.when(F.array_contains("rules", rule.kind), _spans(F.col("text"), rule, n)).otherwise(none) if rule.kind in indexed
            else _spans(F.col("text"), rule, n) for n, rule in enumerate(rules)]
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(F.sort_array(F.flatten(F.array(*each))), lambda s: F.struct(
        F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    columns = [F.col("given").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c != "secrets"]
    return keyed.select(*columns, named.alias("secrets"))
