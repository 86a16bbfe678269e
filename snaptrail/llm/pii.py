"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the short strings that personal data
cannot do without: at-signs, digits, plus signs, URL schemes and words that
announce an identifier. A parser per kind then expands from its anchor to the
exact boundaries and checks the find. Parsers only look at characters next to
an anchor, and never read a run of digits twice, so long texts stay linear.
"""

from __future__ import annotations

import hashlib
import re
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.texts import map_texts

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@")
# What follows a cue: words such as "number", "no." and "is", then the value. A short
# cue at the end of a longer word ("taliban") announces nothing.
VALUE = re.compile(r"(?<![a-z]iban)(?<![a-z]ssn)"
                   r"(?:[\s:#=]{1,4}(?i:(?:no|nr|num)\.|(?:no|nr|num|numbers?|id|code|is|are|was)\b))*+"
                   r"(?:[\s:#=]{1,4}|(?<=\.))([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")

# Words that announce an account or identity number, in small letters or capitals.
CUES = ("iban", "ssn", "passport", "account")
KINDS = ("email", "ip", "card", "phone", "login", "account")


def anchors() -> ahocorasick.Automaton:
    """Finds every anchor; its value is the kind of parser to try."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 0))
    cues = ("".join(letters) for cue in CUES for letters in product(*zip(cue, cue.upper())))
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((cue, "account") for cue in cues)]:
        found.add_word(text, (kind, len(text) - 1))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all personal data, by start and then as in ``KINDS``.

    Within a kind, finds do not overlap; a candidate that fails its check (a
    card number's digits, a part of an address) is dropped whole.
    """
    found = []
    email_from = address_from = card_from = phone_from = 0
    for last, (kind, back) in automaton.iter(text):
        at = last - back
        if kind == "digit":
            if at >= address_from:
                if match := ADDRESS.match(text, at):
                    address_from = match.end()
                    if all(len(part) < 4 and int(part or 0) <= 255 for part in (g.lstrip("0") for g in match.groups())):
                        found.append((at, match.end(), 1))
                else:  # no later digit of this run can start one either
                    address_from = DIGITS.match(text, at).end()
            if at >= card_from and (match := CARD.match(text, at)):
                card_from = match.end()
                if match.end() - at >= 12:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append((at, match.end(), 2))
        elif kind == "email":
            start = at
            while start > email_from and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                email_from = match.end()
                found.append((start, match.end(), 0))
        elif kind == "phone":
            if at >= phone_from and (match := PHONE.match(text, at)):
                phone_from = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found.append((at, match.end(), 3))
        elif kind == "login":
            if match := LOGIN.match(text, at):
                found.append((at + 3, match.end() - 1, 4))
        elif (match := VALUE.match(text, last + 1)) and sum(c.isdigit() for c in match[1]) >= 6:
            found.append((match.start(1), match.end(1), 5))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2], x[1]))]


def written(found: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)


def find(docs: DataFrame) -> DataFrame:
    """Per document: counts of e-mail addresses, IP addresses, card and phone
    numbers, a digest of those, and all spans as ``kind:start:end`` in code
    points. Null and empty texts hold none."""
    def make():
        automaton = anchors()

        def work(texts):
            out = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for text in texts:
                found = spans(text.decode("utf-8", "replace"), automaton)
                base = [x for x in found if x[2] in KINDS[:4]]
                for kind in KINDS[:4]:
                    out[f"n_{kind}"].append(sum(x[2] == kind for x in base))
                out["base_sha256"].append(hashlib.sha256(written(base).encode()).hexdigest())
                out["spans"].append(written(found))
            return out
        return work

    return map_texts(docs, make, "n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string")


def masked(text: str, found: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans, the union is replaced and named after the first."""
    parts, done = [], 0
    for start, end, kind in found:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; a null text stays null.
    All other columns are kept as they are."""
    columns, others = docs.columns, tuple(c for c in docs.columns if c != "text")

    def make():
        automaton = anchors()

        def work(texts):
            decoded = (t.decode("utf-8", "replace") for t in texts)
            return {"_masked": [masked(t, spans(t, automaton)) for t in decoded]}
        return work

    known = docs.withColumn("_known", F.col("text").isNotNull())
    out = map_texts(known, make, "_masked string", keep=(*others, "_known"))
    return out.withColumn("text", F.when(F.col("_known"), F.col("_masked"))).select(*columns)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document under ``root``."""
    return find(spark.read.parquet(f"{root}/documents.parquet"))
