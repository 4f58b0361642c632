"""Find personal identifiers, and learn from their surroundings to find more.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They are
the seeds: the words before them are patterns, and patterns and the identifier-like values
they precede make a graph.  A pattern is trusted while most of its values are seeds or follow
other trusted patterns too; after a few rounds the values that trusted patterns lead to
are reported as well, though no form describes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import bind, matches
from pitwall.session import ensure_checkpoint_dir

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "learned")

#: Rounds of scoring, the share of good values a pattern needs, and the different seeds that it must precede.
ROUNDS = 3
TRUST = 0.8
SEEDS = 5

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and the look-behinds keep long runs of letters or digits linear;
# \G lets a match start where the last one ended.
_FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]"}
# Short groups with digits, some in brackets, joined by single marks or spaces, are one value; capitals may
# stand between them.  Anything else ends at a space.
_GROUP = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{1,6}+(?![A-Za-z0-9])"
_GROUPS = (rf"(?:\({_GROUP}\)|(?<![A-Za-z0-9])(?:[A-Za-z]{{1,4}}-)?+{_GROUP})"
           rf"(?:(?:[\x20./-]|(?<=\))|(?=\())(?:[A-Z]{{2,4}}[\x20-])?+(?:\({_GROUP}\)|{_GROUP}))++(?![._@/-][A-Za-z0-9])")
_VALUE = _GROUPS + r"|(?<![A-Za-z0-9])(?=[A-Za-z._@/-]*+[0-9])[A-Za-z0-9]++(?:[._@/-][A-Za-z0-9]++)*+"
_NONE = "cast(array() as array<struct<start:int,rank:int,end:int,value:string,before:string>>)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return bind(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _before(text: Column, start: Column) -> Column:
    """The last two words, or parts of words, before a place; at most 40 characters back."""
    left = F.lower(F.trim(F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))))
    return F.regexp_extract(left, r"(?:\S+\s+)?\S+$", 0)


def _described(text: Column, found: Column, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lower(m["value"]).alias("value"),
        _before(text, m["start"]).alias("before")))


def _seeds(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, _FORMS[kind]), lambda m: _valid(kind, m["value"]))
    return F.when(F.rlike(text, F.lit(_SIGNS[kind])), _described(text, found, KINDS.index(kind))).otherwise(F.expr(_NONE))


def _blank(kind: str) -> Callable[[Column], Column]:
    """Replaces the valid values of a kind in a text by as many spaces."""
    def blank(text: Column) -> Column:
        return F.when(F.rlike(text, F.lit(_SIGNS[kind])), _filled(text, kind)).otherwise(text)

    return blank


def _filled(text: Column, kind: str) -> Column:
    def fill(values: Column) -> Column:
        blanks = F.transform(values, lambda v: F.when(_valid(kind, v), F.repeat(F.lit(" "), F.length(v))).otherwise(v))
        return F.array_join(F.zip_with(F.split(text, _FORMS[kind], -1), blanks, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit("")))), "")

    return bind(F.regexp_extract_all(text, F.lit(_FORMS[kind]), F.lit(0)), fill)


def _others(text: Column) -> Column:
    """Values of at least six characters with four digits that have none of the known forms."""
    rest = text
    for kind in _FORMS:
        rest = bind(rest, _blank(kind))
    found = F.filter(matches(rest, _VALUE), lambda m: (F.length(m["value"]) >= 6) & (F.length(_digits(m["value"])) >= 4))
    return F.when(F.rlike(text, F.lit("[0-9]")), _described(text, found, KINDS.index("learned"))).otherwise(F.expr(_NONE))


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Score patterns by the values they precede, and return the patterns to trust.

    ``edges`` holds distinct rows of ``before`` (the pattern), ``value`` and ``known`` (whether
    the value is a seed).  A pattern is trusted while seeds, and values that another trusted pattern
    also precedes, make up ``TRUST`` of its different values, ``SEEDS`` of them being seeds.  No
    value speaks for a pattern because of that pattern alone.  Returns ``before``.
    """
    def scored(supported: DataFrame) -> DataFrame:
        return (supported.groupBy("before").agg(F.avg(F.col("good").cast("int")).alias("share"), F.count_if("known").alias("seeds"))
                .where((F.col("share") >= TRUST) & (F.col("seeds") >= SEEDS)).select("before", F.lit(1).alias("trusted")))

    values = edges.groupBy("before", "value").agg(F.max("known").alias("known"))
    patterns = scored(values.withColumn("good", F.col("known")))
    for _ in range(ROUNDS - 1):
        led = values.join(patterns, "before", "left").withColumn("trusted", F.coalesce("trusted", F.lit(0)))
        by_value = led.groupBy("value").agg(F.sum("trusted").alias("patterns"))
        patterns = scored(led.join(by_value, "value").withColumn("good", F.col("known") | (F.col("patterns") > F.col("trusted"))))
    return patterns.select("before")


def _learned(found: DataFrame) -> DataFrame:
    """The spans that trusted patterns lead to, by text."""
    ensure_checkpoint_dir(found.sparkSession)
    rows = (found.select("text_id", F.explode(F.concat("seeds", "others")).alias("at"))
            .select("text_id", "at.*").where("before <> ''").distinct().checkpoint())
    known = F.col("rank") < KINDS.index("learned")
    patterns = trusted_patterns(rows.select("before", "value", known.alias("known")).distinct())
    return (rows.where(~known).join(patterns, "before").groupBy("text_id")
            .agg(F.collect_list(F.struct("start", "rank", "end")).alias("learned")))


def _found(rows: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    seeds = F.concat(*[_seeds(body, kind) for kind in _FORMS])
    return rows.withColumns({"text_id": F.xxhash64(body), "seeds": seeds, "others": _others(body)})


def _bare(spans: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in every document.

    Returns one row per document: its id and ``spans``, an array of ``start``, ``rank`` (the place of
    the kind in ``KINDS``) and ``end`` (code points, end exclusive), in that order.  Spans of
    one kind don't overlap; those of different kinds may.  Null and empty texts have none,
    and repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _found(docs.select(doc_id, text), text).drop(text).checkpoint()
    spans = F.sort_array(F.concat(_bare("seeds"), F.coalesce("learned", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return found.join(_learned(found), "text_id", "left").select(doc_id, spans.alias("spans"))


def described_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column) -> Column:
    """The text with every span, or overlapping spans together, replaced by its kind in brackets."""
    kinds = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, s["start"] - state["end"])
        parts = F.when(s["start"] >= state["end"], F.concat(state["parts"], F.array(gap, F.get(kinds, s["rank"])))).otherwise(state["parts"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["end"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind, such as ``[EMAIL]``; other columns stay as they are."""
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("body"))
    found = _found(kept, "body")
    learned = _learned(found)
    spans = F.sort_array(F.concat(_bare("seeds"), F.coalesce("learned", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    clean = F.when(F.size("spans") > 0, _masked(F.col("body"), F.col("spans"))).otherwise(F.col("body"))
    return (found.drop("others").join(learned, "text_id", "left").withColumn("spans", spans)
            .select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns]))
