"""Finding personal data in texts, with Spark's own functions only.

Regular expressions propose spans.  Numbers that carry a checksum must pass it:
Luhn for cards and national numbers, the remainder by 97 for bank accounts.
Each kind starts with a score, which words near a span raise or lower; spans of
the further kinds below ``LEAST_SCORE`` are dropped.

Patterns use possessive quantifiers, and start only where a match could begin,
so they take linear time and constant stack on any text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.llm.spans import matches, with_starts


class Kind(NamedTuple):
    name: str
    pattern: str
    #: A cheap test that every text with a match passes.
    hint: str
    score: float
    #: Words near a span that speak for it, and against it.
    context: str
    against: str = r"(?!)"


#: Length of an account number (IBAN), and the countries that use it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _accounts() -> str:
    """A pattern of account numbers, which ends each where its country's numbers end."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


#: These are reported whatever their score.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, r"mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.7, r"\bip\b|address|server|host", r"version|release|section"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", 0.8, r"card|visa|master|credit|pay", r"order|tracking|isbn"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.8, r"phone|tel|call|mobile|fax"),
)
FURTHER = (
    Kind("iban", _accounts(), "", 0.6, r"iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", 0.4, r"ssn|social|security|tax", r"order|part|model"),
    Kind("personnummer", r"(?<![0-9-])(?:19|20)?[0-9]{2}[01][0-9][0-3][0-9][-+][0-9]{4}(?![0-9-])", "", 0.5, r"person|pnr|född|id\b", r"org|order|faktura"),
    Kind("mac", r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![0-9A-Fa-f:])", ":", 0.6, r"mac|device|adapter|wifi"),
)
LEAST_SCORE = 0.5
#: Characters on the left of a span that count as near.
NEAR = 40


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weight(digit: Column, place: Column) -> Column:
        value = digit.cast("int")
        double = F.when(value > 4, value * 2 - 9).otherwise(value * 2)
        return F.when(place % 2 == 1, double).otherwise(value)

    places = F.transform(F.split(F.reverse(digits), ""), weight)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number, letters and digits only, leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, print, kind, start, end, score, base): each document's personal data.

    ``start`` and ``end`` count characters, ``end`` exclusive.  ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.  A document without any
    has one row with a null kind, as has a null or empty text.  ``print`` is a
    hash of the text: rows equal in ``doc_id`` and text are one document.

    Matches of a kind never overlap; a match that fails its check is dropped
    and not tried again from a later character.  Kinds may overlap each other.
    """
    text = F.col("text")
    # One pass over the digits tells which texts can hold numbers at all.
    long_number = text.rlike(r"[0-9](?:[ -]?[0-9]){15}")
    found = []
    for kind in (*BASE, *FURTHER):
        gate = F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)
        if kind.name == "card":
            gate = long_number
        elif kind.name == "iban":
            gate = text.rlike(r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}")
        elif kind.name == "ip":
            gate = text.rlike(r"[0-9]\.[0-9]")
        elif kind.name == "personnummer":
            gate = text.rlike(r"[0-9][-+][0-9]{4}")
        elif kind.hint == "-":
            gate = text.rlike(r"[0-9]-[0-9]{2}")
        listed = F.transform(matches(text, F.lit(kind.pattern)), lambda x, i: F.struct(
            F.lit(kind.name).alias("kind"), i.alias("place"), F.length(x["gap"]).alias("gap_size"), F.length(x["match"]).alias("size"),
            F.right(x["gap"], F.lit(NEAR)).alias("near"), x["match"].alias("match")))
        # Behind the last match comes one more gap.
        found.append(F.when(gate, F.filter(listed, lambda x: x["match"].isNotNull())))
    empty = "array<struct<kind:string,place:int,gap_size:int,size:int,near:string,match:string>>"
    every = F.concat(*[F.coalesce(x.cast(empty), F.array().cast(empty)) for x in found])
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", F.xxhash64("text").alias("print"), F.explode_outer(every).alias("m"))
            .select("doc_id", "print", "m.*"))
    spans = with_starts(rows, ["doc_id", "print", "kind"])

    digits = F.regexp_replace("match", "[^0-9]", "")
    account = F.regexp_replace("match", " ", "")
    checked = (
        F.when(F.col("kind") == "ip", F.forall(F.split("match", r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
        .when(F.col("kind") == "card", F.length(digits).between(16, 19) & luhn(digits))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .when(F.col("kind") == "iban", mod97(account))
        .when(F.col("kind") == "personnummer", luhn(F.right(digits, F.lit(10))))
        .otherwise(True))
    score, base = F.lit(None).cast("double"), F.col("kind").isin(*[k.name for k in BASE])
    near = F.lower("near")
    for kind in (*BASE, *FURTHER):
        own = kind.score + F.when(near.rlike(kind.context), 0.3).otherwise(0.0) - F.when(near.rlike(kind.against), 0.3).otherwise(0.0)
        score = F.when(F.col("kind") == kind.name, F.greatest(F.lit(0.0), F.least(F.lit(1.0), own))).otherwise(score)
    spans = spans.withColumn("score", score)
    good = checked & (base | (F.col("score") >= LEAST_SCORE))
    # A failed match still leaves its document a row.
    return spans.select("doc_id", "print", F.when(good, F.col("kind")).alias("kind"), F.col("start").cast("long").alias("start"),
                        (F.col("start") + F.col("size")).cast("long").alias("end"), "score", base.alias("base"))


def redacted(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text): texts with each span replaced by its kind in brackets.

    Of overlapping spans the first one, or of those with one start the longest, is named.
    """
    named = spans.where("kind is not null").groupBy("doc_id", "print").agg(
        F.sort_array(F.collect_list(F.struct("start", (-F.col("end")).alias("e"), "kind"))).alias("spans"))
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def put(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], -span["e"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct((-span["e"]).alias("at"), F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]")).alias("out")))

    text = F.aggregate("spans", state, put, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"].cast("int") + 1, F.length("text"))))
    return (docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"))
            .join(named, ["doc_id", "print"], "left")
            .select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(text).alias("text")))
