"""Personal data in texts: exact formats, and looser ones judged by labelers that vote."""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import written

KINDS = ("email", "ip", "card", "phone")

# The exact formats.  Possessive loops and look-behinds only keep long runs from being tried again.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser formats: spelled-out addresses, addresses with a port or in brackets, short card numbers, national numbers.
LOOSE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64}+\s?[\[(]?\bat\b[\])]?\s?[a-z0-9-]{1,63}+\s?[\[(]?\bdot\b[\])]?\s?[a-z]{2,10}\b",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9.-])[0-9]{4}[.\x20-]?[0-9]{6}[.\x20-]?[0-9]{4,5}(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?:00[1-9][0-9]{0,2}[\x20-])?\(?0?[1-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# What a gazetteer knows of each kind: domain endings, network prefixes, card issuers, area codes of no subscriber.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    "card": r"^(?:3[47]|30[0-5]|36|38)",
    "phone": r"^(?:00[1-9]|\(?0?[2-9][0-9]{2})",
}
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write to|reach)",
    "ip": r"(?i)(?:\bip\b|address|host|server)",
    "card": r"(?i)(?:card|visa|amex|payment|diners)",
    "phone": r"(?i)(?:phone|\btel\b|call|mobile|fax|dial)",
}
CONTEXT = 40       # characters before a span in which the cues are looked for
LABELERS = ("by_format", "by_gazetteer", "by_context")
ACCEPTED = 0.9     # least probability of an added span
PRIOR_VOTES = 2.0  # imagined right votes per labeler, and half as many wrong ones


def _matches(text: Column, pattern: str) -> Column:
    """All matches as ``(start, end, match, before)``, in code points, from the text between them."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["match"])
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"),
                        F.right(step["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(text.rlike(pattern), F.aggregate(steps, state, add, lambda done: done["spans"])).otherwise(empty)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _check_digit(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the exact format holds: octets, check digit, number of digits."""
    digits = _digits(match)
    return {"email": F.lit(True),
            "ip": match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": F.length(digits).between(16, 19) & _check_digit(digits),
            "phone": F.length(digits).between(8, 15)}[kind]


def _candidates(found: DataFrame) -> DataFrame:
    """One row per loose span, with the labelers' votes: 1 for, 0 against, -1 for none."""
    spans = found.select("row", F.explode("loose").alias("span")).select("row", "span.*")

    def by_kind(rule) -> Column:
        chosen = F.lit(-1)
        for kind in KINDS:
            chosen = F.when(F.col("kind") == kind, rule(kind)).otherwise(chosen)
        return chosen

    digits = _digits(F.col("match"))
    formats = {"email": F.when(F.col("match").rlike(r"[\[(]"), 1).otherwise(-1), "ip": F.lit(1),
               "card": _check_digit(digits).cast("int"),
               "phone": F.when(F.col("match").rlike(r"^(?:00|\()"), 1).otherwise(-1)}
    return spans.select(
        "row", "kind", "start", "end",
        by_kind(lambda k: formats[k]).alias("by_format"),
        by_kind(lambda k: F.col("match").rlike(KNOWN[k]).cast("int")).alias("by_gazetteer"),
        by_kind(lambda k: F.when(F.col("before").rlike(CUES[k]), 1).otherwise(0)).alias("by_context"),
        F.least(F.length(digits), F.lit(20)).alias("n_digits"),
        F.col("match").rlike(r"[^0-9A-Za-z]").cast("int").alias("parted"))


def reliabilities(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """The probability that the spans behind each pattern of votes are real, by expectation-maximisation.

    ``patterns`` holds votes and how many spans have them.  Each labeler has
    one rate of voting for real spans and one for others, both estimated.
    """
    real = [(1 + sum(v == 1 for v in votes)) / (2 + sum(v >= 0 for v in votes)) for votes, _ in patterns]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (sum(p * n for p, (_, n) in zip(real, patterns)) + 1) / (total + 2)
        rates = []
        for k in range(len(LABELERS)):
            cast = [(p, n, votes[k]) for p, (votes, n) in zip(real, patterns) if votes[k] >= 0]
            rates.append(tuple(
                (sum(w(p) * n for p, n, v in cast if v == 1) + first * PRIOR_VOTES)
                / (sum(w(p) * n for p, n, _ in cast) + 1.5 * PRIOR_VOTES)
                for w, first in ((lambda p: p, 1.0), (lambda p: 1 - p, 0.5))))
        odds = [log(share / (1 - share)) + sum(
            log(yes / no) if v == 1 else log((1 - yes) / (1 - no))
            for v, (yes, no) in zip(votes, rates) if v >= 0) for votes, _ in patterns]
        real = [1 / (1 + exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return real


def _accepted(candidates: DataFrame) -> DataFrame:
    """The candidates that a classifier trained on the voted labels takes for real."""
    traits = [*LABELERS, "n_digits", "parted"]
    # One row per combination of a few small values: at most some thousands, whatever the input.
    groups = candidates.groupBy("kind", *traits).count().collect()
    if not groups:
        return candidates
    real = reliabilities([(tuple(g[k] for k in LABELERS), g["count"]) for g in groups])
    rows = [(*[float(g[t]) for t in traits], float(side), (p if side else 1 - p) * g["count"])
            for g, p in zip(groups, real) for side in (0, 1)]
    spark = candidates.sparkSession
    table = spark.createDataFrame(rows, [*traits, "label", "weight"])
    vectors = VectorAssembler(inputCols=traits, outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(vectors)
    odds = F.lit(float(model.intercept))
    for trait, weight in zip(traits, model.coefficients):
        odds = odds + F.col(trait) * float(weight)
    return candidates.where(odds >= log(ACCEPTED / (1 - ACCEPTED)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, exact, spans)``: e-mail and network addresses, card and phone numbers of every text.

    Both columns are lists of ``(kind, start, end)`` in code points, ordered by kind (as
    in ``KINDS``) and start.  ``exact`` has what matches an exact format and its check.
    ``spans`` adds looser spellings that don't overlap these.  For them a format rule, a
    gazetteer and the words before vote; the labelers' reliabilities are estimated from how
    they agree over the whole table, and a classifier trained on the result decides.

    A null text counts as empty and has no spans.  Repeated rows are kept.
    An empty table gives an empty result.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def labelled(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["match"].alias("match"), s["before"].alias("before")))

    def checked(kind: str) -> Column:
        return F.filter(_matches(text, FORMATS[kind]), lambda s: _valid(kind, s["match"]))

    exact = F.concat(*[labelled(k, checked(k)) for k in KINDS])
    loose = F.concat(*[labelled(k, _matches(text, LOOSE[k])) for k in KINDS])
    found = docs.select("doc_id", exact.alias("exact"), loose.alias("loose"))
    apart = F.filter("loose", lambda s: ~F.exists(
        "exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))
    short = F.transform("exact", lambda s: F.struct(s["place"].alias("place"), s["start"].alias("start"),
                                                    s["end"].alias("end"), s["kind"].alias("kind")))
    found = written(found.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                 short.alias("exact"), apart.alias("loose")), "personal-data")
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    added = (_accepted(_candidates(found)).groupBy("row")
             .agg(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind")).alias("added")))
    spans = F.array_sort(F.concat("exact", F.coalesce("added", F.array().cast(found.schema["exact"].dataType))))
    return found.join(added, "row", "left").select("doc_id", "exact", spans.alias("spans"))
