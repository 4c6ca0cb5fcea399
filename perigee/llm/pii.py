"""Find personal data by expanding around anchors.

One Aho-Corasick pass finds the places worth a look: at-signs, digits, plus
signs, link starts and identifier cues.  A small parser per kind expands
each anchor to its full extent and validates it.
"""

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.sources.tables import read_table

#: Kinds with fixed patterns, then those found by links and cues; spans at one place follow this order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://", "www.")
#: Words after which a value with digits identifies a person or account.
CUES = ("account", "acct", "iban", "passport", "ssn", "license no", "member id", "customer id", "user id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+(:[0-9]+)?([/?#][^\s<>\"']*)?")
#: What may stand between a cue and its value; group 1 is the separator, a blank at least.
_LEAD = re.compile(r"\.?(?:\s?(?:no|number|id)\b\.?)?(\s?[:=#]\s?|\s)", re.I)
_ACCOUNT = re.compile(r"[A-Z]{0,4}[0-9][A-Z0-9 -]{5,32}[A-Z0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9])+")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("at", "@"), ("digit", "0123456789"), ("plus", "+"), ("url", SCHEMES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _iban_end(text: str, start: int) -> int | None:
    """End of the IBAN at ``start``, if its country's length and its check digits hold."""
    m = _IBAN.match(text, start)
    length = IBAN_LENGTHS.get(text[start : start + 2])
    if not m or not length:
        return None
    places = [i for i in range(start, m.end()) if text[i] not in " -"][:length]
    code = "".join(text[i] for i in places)
    if len(code) < length or int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 != 1:
        return None
    return places[-1] + 1


def _account(text: str, cue: int, after: int) -> tuple[int, int] | None:
    """The value that belongs to the cue at ``cue``, which ends at ``after``."""
    lead = _LEAD.match(text, after)
    if not lead or (lead[1].isspace() and cue and text[cue - 1].isalnum()):
        return None
    if end := _iban_end(text, lead.end()):
        return lead.end(), end
    m = _ACCOUNT.match(text, lead.end())
    return m.span() if m else None


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, by start, then kind; offsets in code points.

    Matches of one kind never overlap; a match that fails its validation
    still uses up its text.
    """
    spans = []
    reach = dict.fromkeys(KINDS, 0)

    def settle(kind: str, start: int, end: int, valid: bool) -> None:
        reach[kind] = end
        if valid:
            spans.append((start, end, kind))

    text = text or ""
    # Cues count in any case. Lower case keeps all offsets but for the dotted capital I, which would become two characters.
    for last, (anchor, width) in anchors.iter(text.replace("\u0130", "_").lower()):
        at = last - width + 1
        if anchor == "digit":
            if at >= reach["ip"]:
                if m := _IP.match(text, at):
                    settle("ip", at, m.end(), all(map(_small, m.group().split("."))))
                else:
                    reach["ip"] = _NUMBER.match(text, at).end()
            if at >= reach["card"] and (m := _CARD.match(text, at)):
                digits = m.group().replace(" ", "").replace("-", "")
                settle("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = at
            while start > reach["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, last + 1)):
                settle("email", start, m.end(), True)
        elif anchor == "plus":
            if m := _PHONE.match(text, at):
                settle("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m.group()) <= 15)
        elif anchor == "url":
            if at >= reach["url"] and text.startswith(SCHEMES, at) and (m := _URL.match(text, last + 1)):
                settle("url", at, m.end(), True)
        elif at >= reach["account"] and (span := _account(text, at, last + 1)):
            settle("account", *span, sum(c.isdigit() for c in text[slice(*span)]) >= 6)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str | None, anchors: ahocorasick.Automaton) -> str | None:
    """Replace personal data by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in find_spans(text, anchors):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document.

    Reads ``doc_id, text``; returns one row per input row: ``doc_id``, counts
    ``n_email, n_ip, n_card, n_phone``, ``base_sha256`` (of the spans of these
    four kinds) and ``spans``: ``kind:start:end`` of all kinds, joined by
    commas.  A null or empty text has none.  Repeated rows are reported each.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py(), anchors)
                named = [(k, f"{k}:{a}:{b}") for a, b, k in spans]
                counts = [sum(k == kind for k, _ in named) for kind in BASE_KINDS]
                base = ",".join(n for k, n in named if k in BASE_KINDS)
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(n for _, n in named)))
            names = [*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
            types = [pa.int64()] * len(BASE_KINDS) + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names]
            )

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind; keeps rows and columns. A null text stays null."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        for batch in texts:
            yield batch.map(lambda t: redact(t, anchors), na_action="ignore")

    return docs.withColumn("text", clean(F.col("text").cast("string")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, data_dir, "documents"))
