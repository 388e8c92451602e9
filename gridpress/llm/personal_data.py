"""Finding personal data in texts, with DataFrame functions only.

Regular expressions propose spans. Checks confirm them: the Luhn sum of card
numbers, the remainder by 97 of bank accounts, the range of address parts.
Words nearby raise or lower a span's score. Kinds with a clear form are
always reported; the others need a checksum or a word that speaks for them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Running sums are first taken over so many values, then over their totals.
BLOCK = 1000

SPAN_TYPE = "struct<kind:string,start:int,end:int,score:int>"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(8, 15)


def _is_address(found: Column) -> Column:
    return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def _is_account(found: Column) -> Column:
    """Whether a bank account number, its first four characters moved to the
    end and letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.translate(found, " ", "")
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    values = F.transform(F.filter(signs, lambda sign: sign != ""), lambda sign: F.conv(sign, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` (0 to 100) is what form and check are worth. Words matching
    ``speaks_for`` within ``CONTEXT`` characters add 30, words matching
    ``speaks_against`` take 30 away. A span is reported from ``needed`` on.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column] | None
    score: int
    speaks_for: str
    speaks_against: str = r"\b(?:version|release|isbn|order no|invoice no|part no)\b"
    needed: int = 0


# Possessive groups keep the time linear and the stack flat in long runs. A
# match starts where its run of characters starts, or where the last match ended.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None, 70, r"\b(?:e-?mail|contact|write to)\b",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 60, r"\b(?:ip|address|host|server|logged in)\b"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 70, r"\b(?:card|credit|debit|visa|mastercard|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 60, r"\b(?:phone|telephone|tel|call|mobile|fax)\b"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        _is_account, 60, r"\b(?:iban|bank|account|transfer)\b", needed=50,
    ),
    Kind(
        "national_id", r"(?<![0-9A-Za-z+.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
        None, 30, r"\b(?:ssn|social security|tax id|national id)\b", needed=50,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9A-Za-z+.-])(?<![0-9][ .-])(?:\([0-9]{3}\) |[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
        None, 30, r"\b(?:phone|telephone|tel|call|mobile|fax)\b", needed=50,
    ),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column) -> Column:
    """Sums of an integer array up to and including each place.

    An array grows by copying, so long ones are summed in blocks.
    """
    def sums(x: Column) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(x, start, lambda s, v: F.concat(s, F.array(F.element_at(s, -1) + v)))

    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: sums(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
    joined = _with(
        blocks,
        lambda own: _with(
            sums(F.transform(own, lambda x: F.element_at(x, -1))),
            lambda before: F.flatten(F.transform(
                own, lambda x, i: F.transform(F.slice(x, F.lit(2), F.size(x) - 1), lambda v: v + F.get(before, i))
            )),
        ),
    )
    return F.when(F.size(values) > 0, joined).otherwise(F.array().cast("array<int>"))


def _spans(kind: Kind, found: Column, gaps: Column) -> Column:
    """Confirmed spans from the matches of a text and the gaps around them."""
    steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))

    def span(m: Column, i: Column, starts: Column) -> Column:
        near = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT)), F.lit("\n"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.speaks_for), 30).otherwise(0)
        score = F.greatest(F.lit(0), F.least(F.lit(100), score - F.when(near.rlike(kind.speaks_against), 30).otherwise(0)))
        start = F.get(starts, i)
        made = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"), score.alias("score"))
        return F.when(kind.confirms(m), made) if kind.confirms else made

    confirmed = _with(running_sums(steps), lambda starts: F.transform(found, lambda m, i: span(m, i, starts)))
    reported = F.filter(confirmed, lambda s: s.isNotNull() & (s["score"] >= kind.needed))
    return F.when(F.size(found) > 0, reported).otherwise(F.array().cast(f"array<{SPAN_TYPE}>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add an array ``personal`` of all spans: kind, start, end and score.

    Spans are ordered by kind, in the order of ``kinds``, then by start.
    Positions count code points, the end is exclusive. Spans of one kind do
    not overlap; those of different kinds may. A null or empty text gives an
    empty array; no row is dropped. The name gets trailing underscores if
    taken.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    name = fresh_name(docs, "personal")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = [fresh_name(docs, f"_found_{k.name}") for k in kinds]
    gaps = [fresh_name(docs, f"_gaps_{k.name}") for k in kinds]
    # one step per array, so that each pattern runs once over a text without matches
    matched = docs.select(*own, *[F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)).alias(f) for k, f in zip(kinds, found, strict=True)])
    parted = matched.select(
        *own, *found, *[F.when(F.size(f) > 0, F.split(body, k.pattern)).alias(g) for k, f, g in zip(kinds, found, gaps, strict=True)]
    )
    spans = [_spans(k, F.col(f), F.col(g)) for k, f, g in zip(kinds, found, gaps, strict=True)]
    return parted.select(*own, F.concat(*spans).alias(name))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *names: str) -> Column:
    """The spans of some kinds only."""
    return F.filter(spans, lambda s: s["kind"].isin(*names))
