"""Finding credentials in documents with a trigram inverted index.

Each rule's regular expression is turned into a Boolean trigram query: an OR of clauses, each an
AND of three-letter strings that every match must contain.  The index lists, for each of these
trigrams, the documents that hold it.  Intersecting a clause's postings leaves the candidate
documents, and only those are searched with the expression itself.  A rule without mandatory
trigrams (a run of hexadecimal digits) is searched in every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import own_names, row_key, saved

GAP = "\0"
MAX_VARIANTS = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret; its ``group`` must have ``min_length`` characters to count."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"github_pat_[A-Za-z0-9_]{20,}"),
)


def _variants(tree) -> list[str]:
    """Lower-case texts that cover every match; GAP stands for any text, the empty one included."""
    found = [""]
    for op, arg in tree:
        if op is regex_tree.LITERAL:
            parts = [chr(arg).lower() if arg < 128 else GAP]
        elif op is regex_tree.SUBPATTERN:
            parts = _variants(arg[-1])
        elif op is regex_tree.BRANCH:
            parts = [s for branch in arg[1] for s in _variants(branch)]
        elif op is regex_tree.MAX_REPEAT and arg[:2] == (0, 1):
            parts = ["", *_variants(arg[2])]
        elif op is regex_tree.MAX_REPEAT and arg[0] > 0:
            parts = [s + GAP for s in _variants(arg[2])]
        else:
            parts = [GAP]
        found = list(dict.fromkeys(a + b for a in found for b in parts))
        if len(found) > MAX_VARIANTS:
            found = [GAP]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The clauses of the pattern's trigram query; empty if some match need not hold a trigram."""
    clauses = {
        frozenset(run[i:i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
        for text in _variants(regex_tree.parse(pattern))
    }
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def candidates(keyed: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``_key, _kinds``: the rules whose trigram query each document meets."""
    clauses = [(rule.kind, sorted(grams)) for rule in rules for grams in trigram_query(rule.pattern)]
    trigrams = sorted({t for _, grams in clauses for t in grams})
    # One posting per trigram, document and clause that needs the trigram; the clause keeps a bit for it.
    text = F.lower("text")
    postings = keyed.select("_key", F.explode(F.flatten(F.array_compact(F.array(*[
        F.when(F.contains(text, F.lit(t)), F.array(*[
            F.struct(F.lit(n).alias("clause"), F.lit(1 << grams.index(t)).cast("long").alias("bit"))
            for n, (_, grams) in enumerate(clauses) if t in grams]))
        for t in trigrams])))).alias("posting")).select("_key", "posting.*")
    whole = F.element_at(F.array(*[F.lit((1 << len(grams)) - 1).cast("long") for _, grams in clauses]),
                         F.col("clause") + 1)
    kind = F.element_at(F.array(*[F.lit(k) for k, _ in clauses]), F.col("clause") + 1)
    return (postings.groupBy("_key", "clause").agg(F.bit_or("bit").alias("bits"))
            .where(F.col("bits") == whole)
            .groupBy("_key").agg(F.collect_set(kind).alias("_kinds")))


def _spans(rule: SecretRule) -> Column:
    """All matches of one rule as ``kind, start, end`` (code points, end exclusive), left to right.

    The texts between the matches and the matches themselves alternate, so running lengths give
    the positions.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), lambda s: F.length(s)).alias("before"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda s: F.length(s)).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda s: F.length(s)).alias("value"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["before"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.transform(F.filter(spans, lambda s: s["value"] >= rule.min_length),
                       lambda s: F.struct(s["kind"], s["start"], s["end"]))


@own_names
def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: every match of every rule, sorted by start, then by the rules' order.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay.  A null or empty text has none.
    Repeated rows each get their own result, an empty table gives an empty one, and a column
    named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    found = saved(candidates(keyed, rules), "secret-candidates")
    order = {rule.kind: n for n, rule in enumerate(rules)}
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    by_rule = [
        F.when(F.col("text").rlike(rule.pattern) if not trigram_query(rule.pattern)
               else F.array_contains("_kinds", rule.kind), _spans(rule)).otherwise(none)
        for rule in rules]
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ranked = F.array_sort(F.transform(F.concat(*by_rule), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    # The same plan at every size: the candidates grow with the documents and are not for broadcasting.
    return (keyed.join(found.hint("merge"), "_key", "left")
            .withColumn("secrets", F.when(F.col("text").isNull(), none).otherwise(spans))
            .select(*docs.columns, "secrets"))


@own_names
def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every found secret in ``text`` by ``mask``; overlapping secrets become one mask."""
    found = find_secrets(docs.withColumnRenamed("secrets", "_secrets"), rules)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.when(fresh, F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.coalesce(gap, F.lit(""))).alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets").withColumnRenamed("_secrets", "secrets")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
