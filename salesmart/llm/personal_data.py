"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

All of it is column expressions. A span has its kind, its start and end in the
text (code points, end exclusive) and a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import let

#: Code points before and after a span that are searched for context words.
CONTEXT = 40
#: Spans that score less are not reported.
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.3
SPAN = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    def valid(digits: Column) -> Column:
        size = F.length(digits)
        value = lambda i: F.substring(digits, size - i, F.lit(1)).cast("int")
        doubled = lambda i: value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)
        total = lambda t, i: t + F.when(i % 2 == 1, doubled(i)).otherwise(value(i))
        return F.when(size.between(13, 19), F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), total) % 10 == 0).otherwise(False)
    return let(_digits(match), valid)


def _mod97(match: Column) -> Column:
    """An account number whose check digits hold: moved to the end, letters
    read as 10 to 35, the number leaves 1 when divided by 97."""
    def valid(plain: Column) -> Column:
        turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
        def digit(rest: Column, c: Column) -> Column:
            value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
            return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
        letters = F.filter(F.split(turned, ""), lambda c: c != "")
        return F.length(plain).between(15, 34) & (F.aggregate(letters, F.lit(0), digit) == 1)
    return let(F.regexp_replace(match, " ", ""), valid)


def _octets(match: Column) -> Column:
    octet = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{octet}(\.{octet}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``valid`` confirms; ``hint`` must occur in a text
    for the pattern to match at all and is cheaper to look for."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    context: str


#: Characters of an account number, by the countries whose numbers have so many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers in groups of four. The country says where a number
    ends, so that a word after it is not taken for its last group; only those
    of other countries end where the groups do."""
    def number(countries: str, groups: str, rest: str) -> str:
        return rf"{countries}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{rest}"
    rest = lambda n: rf"\x20?[A-Z0-9]{{{n}}}" if n else ""
    known = [number(f"(?:{names.replace(' ', '|')})", str(size // 4 - 1), rest(size % 4)) for size, names in ACCOUNT_LENGTHS.items()]
    other = number(f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}", "2,7", rf"(?:{rest('1,3')})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# Patterns don't start inside a run that an earlier start has already tried, and
# repeat possessively, so that long runs take linear time and no deep stack.
EMAIL = Kind(
    "email", "@",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    None, 0.9, "mail|contact|write")
IP = Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|address|host|server")
CARD = Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment")
PHONE = Kind(
    "phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
    lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|fax")
IBAN = Kind(
    "iban", "", _account_pattern(),
    _mod97, 0.8, "iban|account|bank|konto|compte|cuenta")
#: A number in national form says little alone: only a context word makes it count.
LOCAL_PHONE = Kind(
    "local_phone", "", r"(?<![+0-9(.-]|[0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    None, 0.3, "phone|call|tel|mobile|fax")

BASE = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE, IBAN, LOCAL_PHONE)


def _spans_of(text: Column, kind: Kind) -> Column:
    """The valid spans of one kind, in order.

    Splitting a text at the matches gives the pieces between them, so the
    lengths of pieces and matches add up to the places of the matches.
    """
    def measured(matches: Column) -> Column:
        def place(pieces: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                start = state.at + F.length(pieces[i])
                end = start + F.length(matches[i])
                return F.struct(end.alias("at"), F.concat(state.found, F.array(F.struct(
                    start.alias("start"), end.alias("end"), matches[i].alias("match")))).alias("found"))
            none = F.array().cast("array<struct<start:int,end:int,match:string>>")
            return F.aggregate(
                F.sequence(F.lit(0), F.size(matches) - 1),
                F.struct(F.lit(0).alias("at"), none.alias("found")), step).found
        return let(F.split(text, kind.pattern, -1), place)

    def scored(x: Column) -> Column:
        around = F.lower(F.concat(
            F.substring(text, F.greatest(x.start - CONTEXT, F.lit(0)) + 1, F.least(x.start, F.lit(CONTEXT))),
            F.lit(" "), F.substring(text, x.end + 1, F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), x.start.cast("bigint").alias("start"), x.end.cast("bigint").alias("end"),
            F.least(score, F.lit(1.0)).alias("score"))

    def confirmed(matches: Column) -> Column:
        spans = measured(matches)
        if kind.valid:
            spans = F.filter(spans, lambda x: kind.valid(x.match))
        return F.filter(F.transform(spans, scored), lambda s: s.score >= LEAST_SCORE)

    none = F.array().cast(SPAN)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.valid in (_luhn,):  # most texts have numbers, few have long ones
        some = F.when(text.rlike(r"(?:[0-9][\x20-]?+){12}[0-9]"), let(found, confirmed)).otherwise(none)
    else:
        some = let(found, lambda m: F.when(F.size(m) > 0, confirmed(m)).otherwise(none))
    return F.when(F.contains(text, F.lit(kind.hint)), some).otherwise(none) if kind.hint else some


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the personal data in each whole text, by kind in the
    order of ``KINDS``, then by start.

    Matches of one kind don't overlap; those of different kinds may. A null or
    empty text has no spans. Rows are kept as they are, repeated ones too; an
    input column named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("spans", F.concat(*(_spans_of(text, kind) for kind in KINDS)))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
