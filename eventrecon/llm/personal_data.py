"""Find personal data with labelling rules whose reliability is learned from the corpus.

Patterns propose spans.  Three labellers vote on each: one on its form, one by
lists of known codes and domains, one by the words before it.  A labeller may
abstain.  Expectation-maximisation over the counts of all vote patterns in the
corpus estimates how reliable each labeller is, without labelled data, and the
resulting probabilities train a naive Bayes classifier over the spans' features,
which decides on the proposals.  Spans of strict form are always reported.

Everything that touches rows is Spark SQL.  Only the counts of vote patterns,
whose number is fixed by the labellers, come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventrecon.llm.tables import saved

# Strict forms.  A match begins where the last one ended or where its run of characters begins, and runs are
# never given back, so the time stays in proportion to the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms, reported only when the classifier accepts them.
LOOSE = {
    "masked_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+).-])(?<![0-9+)]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "social_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
KINDS = (*STRICT, *LOOSE)
CONTEXT_CHARS = 30
PERSONAL_WORDS = r"(?i)\b(?:e-?mail|contact|write|call|phone|tel|fax|mobile|card|visa|address|account|iban|ssn|name)\b"
OTHER_WORDS = r"(?i)\b(?:version|release|order|isbn|issn|page|figure|section|chapter|article|item|part)\b"
KNOWN_DOMAINS = r"(?i)[.\])\x20](?:com|org|net|edu|gov|info|de|fr|es|it|nl|uk|eu|io)$"
IBAN_COUNTRIES = r"^(?:AD|AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IT|LI|LT|LU|LV|MC|MT|NL|NO|PL|PT|RO|SE|SI|SK)"
EM_ROUNDS = 50
BLOCK = 256


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    if kind == "ip":
        def small(part: Column) -> Column:
            number = F.regexp_replace(part, "^0+", "")
            return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(hit, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """``start, end, hit, before`` of every match, in order.

    Splitting at the pattern gives the stretches between the matches, so the
    lengths of both add up to positions in code points.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    both = F.arrays_zip(hits.alias("hit"), pieces.alias("gap"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,hit:string,before:string>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        row = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"),
                       F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

    def length(x: Column) -> Column:
        return F.length(x["gap"]) + F.length(x["hit"])

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + length(x)))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(begins, 1, F.size(parts)), lambda part, begin: F.aggregate(
            part, F.struct(begin.alias("at"), none.alias("rows")), step, lambda state: state["rows"])))

    # Appending copies an array, so positions are summed up within blocks of matches, and then over the blocks.
    def in_blocks(hits: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(hits) / BLOCK).cast("int")), lambda i: F.slice(hits, i * BLOCK + 1, BLOCK))

    # A lambda's argument is computed once, however often its body names it.
    found = F.transform(F.array(F.filter(both, lambda x: x["hit"].isNotNull())), in_blocks)
    found = F.transform(found, placed)[0]
    return F.when(text.rlike(pattern), F.filter(found, lambda x: _valid(kind, x["hit"]))).otherwise(none)


def _votes(kind: str, x: Column) -> dict[str, Column]:
    """1 for personal, 0 for not, -1 for no opinion."""
    hit, before = x["hit"], x["before"]
    listed = F.lit(-1)
    if kind in ("email", "masked_email"):
        listed = F.when(hit.rlike(KNOWN_DOMAINS), 1).otherwise(0)
    elif kind == "iban":
        listed = F.when(hit.rlike(IBAN_COUNTRIES), 1).otherwise(0)
    elif kind == "ip":
        listed = F.when(hit.rlike(r"^(?:0|127|255)\."), 0).otherwise(-1)
    elif kind in ("local_phone", "social_number"):
        listed = F.when(hit.rlike(r"^\(?(?:000|666|9[0-9]{2})"), 0).otherwise(-1)
    return {
        "form": F.when(before.rlike(r"(?:^|[\s(<\"':;,])$"), 1).otherwise(0),
        "listed": listed,
        "context": F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(OTHER_WORDS), 0).otherwise(-1),
    }


def _proposals(text: Column) -> Column:
    """All spans with their kind, in the order of :data:`KINDS`, then by start."""
    def labelled(kind: str, number: int, pattern: str) -> Column:
        return F.transform(_matches(text, pattern, kind), lambda x: F.struct(
            F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            *[vote.cast("int").alias(name) for name, vote in _votes(kind, x).items()]))
    patterns = (STRICT | LOOSE).items()
    return F.concat(*[labelled(kind, i, pattern) for i, (kind, pattern) in enumerate(patterns)])


LABELLERS = ("form", "listed", "context")


def reliabilities(patterns: list[Row], rounds: int = EM_ROUNDS) -> list[float]:
    """The chance that the spans of each vote pattern are personal data.

    ``patterns`` holds counts ``n`` by kind and votes.  Each labeller has one
    chance of a positive vote on personal data and one on other spans; they and
    each kind's share of personal data are estimated in turn.
    """
    chances = [0.9 if r.kind < len(STRICT) else 0.3 + 0.2 * sum({1: 1, 0: -1, -1: 0}[r[v]] for v in LABELLERS)
               for r in patterns]
    for _ in range(rounds):
        share, hit = {}, {}
        for kind in {r.kind for r in patterns}:
            rows = [(r.n, p) for r, p in zip(patterns, chances) if r.kind == kind]
            share[kind] = (1 + sum(n * p for n, p in rows)) / (2 + sum(n for n, _ in rows))
        for v in LABELLERS:
            rows = [(r[v], r.n, p) for r, p in zip(patterns, chances) if r[v] >= 0]
            hit[v] = [(start + sum(n * q * x for x, n, p in rows for q in [p if yes else 1 - p]))
                      / (4 + sum(n * (p if yes else 1 - p) for _, n, p in rows)) for yes, start in ((0, 1), (1, 3))]
        chances = []
        for r in patterns:
            odds = math.log(share[r.kind] / (1 - share[r.kind]))
            for v in LABELLERS:
                if r[v] >= 0:
                    other, personal = hit[v]
                    odds += math.log(personal / other) if r[v] else math.log((1 - personal) / (1 - other))
            chances.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return chances


def train_classifier(patterns: list[Row], chances: list[float]) -> dict[tuple, float]:
    """Log-odds of every feature value ``(name, value)`` and the prior ``()``, from weighted counts."""
    def odds(rows: list[tuple[int, float]]) -> float:
        return math.log((1 + sum(n * p for n, p in rows)) / (1 + sum(n * (1 - p) for n, p in rows)))
    weighted = [(r, (r.n, p)) for r, p in zip(patterns, chances)]
    prior = odds([w for _, w in weighted])
    model = {(): prior}
    for name in ("kind", *LABELLERS):
        for value in {r[name] for r in patterns}:
            model[name, value] = odds([w for r, w in weighted if r[name] == value]) - prior
    return model


def _accepted(x: Column, model: dict[tuple, float]) -> Column:
    score = F.lit(model[()])
    for name in ("kind", *LABELLERS):
        weights = [F.lit(w) for (feature, value), weight in ((k, v) for k, v in model.items() if k)
                   if feature == name for w in (value, weight)]
        score = score + F.coalesce(F.element_at(F.create_map(*weights), x[name]), F.lit(0.0)) if weights else score
    return (x["kind"] < len(STRICT)) | (score > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text, as ``kind:start:end`` in code points.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, the number of
    spans of each strict form (``n_email``, ``n_ip``, ``n_card``, ``n_phone``),
    those spans (``base_spans``) and all ``spans``, ordered by kind, then start.
    Null and empty texts have none; repeated rows each get a result.
    """
    found = saved(docs.select("doc_id", _proposals(F.coalesce("text", F.lit(""))).alias("proposals")), "proposals")
    features = ("kind", *LABELLERS)
    patterns = (found.select(F.explode("proposals").alias("x")).groupBy(*[F.col("x")[f].alias(f) for f in features])
                .agg(F.count("*").alias("n")).orderBy(*features).collect())
    model = train_classifier(patterns, reliabilities(patterns))
    names = F.array(*[F.lit(k) for k in KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")

    base = F.filter("proposals", lambda x: x["kind"] < len(STRICT))
    counts = [F.size(F.array_remove(F.transform("proposals", lambda x: F.when(x["kind"] == i, i).otherwise(-1)), -1))
              .cast("long").alias(f"n_{kind}") for i, kind in enumerate(STRICT)]
    return found.select("doc_id", *counts, joined(base).alias("base_spans"),
                        joined(F.filter("proposals", lambda x: _accepted(x, model))).alias("spans"))
