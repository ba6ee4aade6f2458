"""Finding secrets with a trigram index.

Each rule's regular expression yields a Boolean query over trigrams: every
text that matches holds all trigrams of at least one alternative. Postings of
these trigrams are intersected per document, and only documents that satisfy a
rule's query are matched against its expression. A rule without mandatory
trigrams is matched against every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # A run of hex digits is matched whole from its start, so asking for 24 skips short runs and changes no match.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

SPANS_TYPE = "array<struct<start:int,rank:int,end:int>>"


def _literals(tokens) -> list[list[str]]:
    """Stretches of ``tokens`` that must match literally, each as the list of strings it can be."""
    stretches, current = [], [""]
    for kind, value in tokens:
        choices = None
        if kind is kinds.LITERAL:
            choices = [chr(value)]
        elif kind is kinds.SUBPATTERN:
            inner = _literals(value[-1])
            choices = inner[0] if len(inner) == 1 else None
        elif kind is kinds.BRANCH:
            inner = [_literals(branch) for branch in value[1]]
            choices = [s for i in inner for s in i[0]] if all(len(i) == 1 for i in inner) else None
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is kinds.LITERAL:
            choices = ["", chr(value[2][0][1])]
        if choices is None:
            stretches.append(current)
            current = [""]
        else:
            current = [a + b for a in current for b in choices]
    return [*stretches, current]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every matching text holds in full; empty when none is mandatory."""
    for stretch in _literals(patterns.parse(pattern)):
        query = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in stretch}
        if all(query):
            return sorted(query, key=sorted)
    return []


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, doc_id) for each of ``trigrams`` that a text of ``docs`` (doc_id, text) holds."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents whose postings satisfy a rule's trigram query: doc_id (in a struct, so that null matches null) and kinds."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({t for query in queries.values() for clause in query for t in clause})
    if not wanted:
        return docs.select(F.struct("doc_id").alias("doc"), F.array().cast("array<string>").alias("kinds")).limit(0)
    held = trigram_postings(docs, wanted).groupBy(F.struct("doc_id").alias("doc")).agg(F.collect_set("trigram").alias("held"))

    def all_held(clause: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(clause))), "held")) == 0

    hits = []
    for kind, query in queries.items():
        if query:
            any_clause = all_held(query[0])
            for clause in query[1:]:
                any_clause = any_clause | all_held(clause)
            hits.append(F.when(any_clause, F.lit(kind)))
    return held.select("doc", F.array_compact(F.array(*hits)).alias("kinds")).where(F.size("kinds") > 0)


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Start, rank and end (in code points, end exclusive) of the rule's matches in ``text``.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("checked"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
    )

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.coalesce(piece["long"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        grown = F.when(piece["checked"] >= rule.min_chars, F.concat(seen["found"], span)).otherwise(seen["found"])
        return F.struct(end.alias("at"), grown.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS_TYPE).alias("found"))
    return F.aggregate(pieces, start, add, lambda seen: seen["found"])


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row: doc_id and spans, an array of (start, kind, end) by start, then by the order of ``rules``.

    Null and empty texts have no spans. Rows that repeat an identifier are
    each matched on their own text. An empty table gives an empty result; other
    columns are not read, so their names cannot clash.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    flagged = texts.withColumn("doc", F.struct("doc_id")).join(candidates(texts, rules), "doc", "left")
    none = F.array().cast(SPANS_TYPE)
    found = []
    for rank, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        else:
            possible = F.length("text") >= rule.min_chars
        found.append(F.when(possible, match_spans(F.col("text"), rule, rank)).otherwise(none))
    kinds_by_rank = F.array(*[F.lit(rule.kind) for rule in rules])
    return flagged.select("doc_id", F.sort_array(F.concat(*found)).alias("found")).select(
        "doc_id",
        F.transform(
            "found",
            lambda s: F.struct(s["start"].alias("start"), F.get(kinds_by_rank, s["rank"]).alias("kind"), s["end"].alias("end")),
        ).alias("spans"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many passwords, access keys and long hex strings each document holds, and where."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("listed", listed).select(
        "doc_id",
        *[count_of(rule.kind) for rule in RULES],
        F.sha2("listed", 256).alias("base_sha256"),
        F.col("listed").alias("spans"),
    )
