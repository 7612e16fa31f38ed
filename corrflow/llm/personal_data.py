"""Personal data in texts: patterns propose spans, checks confirm them, words nearby adjust their score.

Each kind has a pattern and a check (Luhn for payment cards, mod-97 for bank
accounts, ranges and digit counts for the others). A confirmed span starts with
the score of its kind, which rises when a word that goes with the kind stands
near it and falls when a word speaks against it. Kinds whose pattern alone
proves little, such as phone numbers without a country code, are reported only
with such a word.

Patterns never scan a run of characters twice, so the work stays in proportion
to the length of a text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

# Least score of a reported span, and how far one word nearby moves it.
LEAST_SCORE = 0.5
WORD_NEARBY = 0.2
# Characters before and after a span that are searched for such words.
BEFORE, AFTER = 50, 20

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD = re.compile(r"[^\W\d_]+")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97, with its first four characters moved last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)

    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in compiled.finditer(text) if valid(m.group()))

    return find


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers. Capitals after one may look like its next group, so fewer groups are tried too."""
    for m in _ACCOUNT.finditer(text):
        end = m.end()
        while end - m.start() >= 15:
            if mod97_valid(text[m.start():end].replace(" ", "")):
                yield m.start(), end
                break
            end = text.rfind(" ", m.start(), end)


_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how its spans are found, their score, and words that raise or lower it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    raised_by: str = ""
    lowered_by: str = ""


# Found by pattern and check alone, whatever stands around.
BASE_KINDS = [
    Kind("email", _emails, 0.8, "email mail contact write correo courriel adresse"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split("."))),
         0.7, "ip address host server client dirección adresse", "version release section versión"),
    Kind("card", _matches(r"[0-9](?:[\x20-]?[0-9])++", lambda s: len(s) <= 37 and 13 <= len(_digits(s)) <= 19 and luhn_valid(_digits(s))),
         0.7, "card credit debit visa mastercard payment tarjeta carte karte", "order tracking isbn serial"),
    Kind("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
         0.7, "phone tel telephone call mobile fax whatsapp teléfono téléphone telefon"),
]
# Reported beside them from LEAST_SCORE on, unless they overlap a span of a kind before.
MORE_KINDS = [
    Kind("iban", _accounts, 0.8, "iban account bank transfer cuenta compte konto"),
    Kind("social_security", _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda s: True),
         0.4, "ssn social security taxpayer"),
    Kind("local_phone", _matches(r"(?<![0-9+().-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,11}(?![0-9])", lambda s: True),
         0.35, "phone tel telephone call mobile fax whatsapp teléfono téléphone telefon", "order invoice tracking isbn serial"),
]
_CONTEXT = {k.name: (frozenset(k.raised_by.split()), frozenset(k.lowered_by.split())) for k in BASE_KINDS + MORE_KINDS}


def _scored(kind: Kind, text: str, start: int, end: int) -> dict:
    near = set(_WORD.findall(text[max(0, start - BEFORE):start].lower() + " " + text[end:end + AFTER].lower()))
    raised, lowered = _CONTEXT[kind.name]
    score = kind.score + WORD_NEARBY * (not near.isdisjoint(raised)) - WORD_NEARBY * (not near.isdisjoint(lowered))
    return {"kind": kind.name, "start": start, "end": end, "score": round(score, 2)}


def _overlaps(spans: list[dict]) -> Callable[[int, int], bool]:
    """A test whether a span shares a character with any of the given ones."""
    starts, ends = [], []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def test(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(ends) and starts[at] < end

    return test


def spans_of(text: str) -> list[dict]:
    """All spans of one text, by kind, then by place; ``end`` is exclusive."""
    found = [_scored(kind, text, *span) for kind in BASE_KINDS for span in kind.find(text)]
    for kind in MORE_KINDS:
        overlaps = _overlaps(found)
        more = [_scored(kind, text, *span) for span in kind.find(text) if not overlaps(*span)]
        found += [s for s in more if s["score"] >= LEAST_SCORE]
    return found


def _find(texts: pa.Array) -> pa.Array:
    # Every kind has an @ or a digit; most texts have neither and are never made Python strings.
    likely = pc.fill_null(pc.match_substring_regex(texts, "[@0-9]"), False)
    found = iter([spans_of(text) for text in texts.filter(likely).to_pylist()])
    return pa.array([next(found) if one else [] for one in likely.to_pylist()], _SPANS)


def personal_spans(text: Column) -> Column:
    """The personal data in a text: kind, start and end in code points, and score; empty for a null text.

    Spans come by kind, in the order of ``BASE_KINDS`` and ``MORE_KINDS``, then by place.
    """
    return F.arrow_udf(_find, SPANS)(text)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced together, by the first one's kind."""
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            out.append(text if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return F.arrow_udf(replace, "string")(text, spans)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows, with personal data in ``text`` replaced by its kind; null texts stay null, all other columns stay as they are."""
    return docs.withColumn(text, without_spans(F.col(text), personal_spans(F.col(text))))
