"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and words that announce an identifier or a secret. Around each
anchor a small parser reads to both sides, finds where the value begins and
ends, and checks it. Text without anchors costs no more than that one pass.

Base kinds, each leftmost and without overlaps among themselves:

* email: local part, @, and a host with at least one dot
* ip: four numbers joined by dots, none over 255
* card: 12 to 19 digits, single blanks or hyphens between them, Luhn sum right
* phone: + and 9 to 15 digits, with blanks, dots, brackets and hyphens between

Further kinds:

* login: user name or password inside a URL, up to its @
* account: an international bank account number with the right check sum
* secret: the value after words such as password or token, and access key ids
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("login", "account", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGITS = re.compile("[0-9]+")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]+(?::[^\s/?#@]*)?)@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"[\s:#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: How many characters the account numbers of a country have.
ACCOUNT_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"'<>]{8,})")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
#: Words that announce a secret, if a sign of assignment and a value follow.
SECRET_CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key")


def cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in SECRET_CUES:
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, ("secret", len(form)))
    for form in ("IBAN", "Iban", "iban"):
        found.add_word(form, ("account", len(form)))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login"), ("AKIA", "key"), *((d, "digit") for d in "0123456789")):
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


CUES = cues()


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def account_sum(number: str) -> bool:
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def account_end(text: str, start: int, end: int) -> int:
    """Where the account number that begins at `start` ends, at `end` or before;
    0 if there is none. Other words may follow the number: it has the length of
    its country or else ends with a word, and its check sum is right."""
    ends = [i + 1 for i in range(start, end) if text[i] != " "]
    number = text[start:end].replace(" ", "")
    whole = [n for n in range(len(ends), 14, -1) if not re.match("[A-Za-z0-9]", text[ends[n - 1]:ends[n - 1] + 1])]
    sizes = [ACCOUNT_SIZES.get(number[:2], 0), *whole]
    return next((ends[n - 1] for n in sizes if 0 < n <= len(ends) and account_sum(number[:n])), 0)


def run_start(text: str, end: int, low: int, letters: str) -> int:
    """Where the run of `letters` that ends at `end` begins, at `low` or later."""
    step = 64
    while True:
        a = max(low, end - step)
        left = len(text[a:end].rstrip(letters))
        if left or a == low:
            return a + left
        step *= 8


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data, in order; ends are exclusive."""
    found: list[tuple[int, str, int]] = []
    email = ip = card = secret = 0  # where the last match of the kind ends
    for last, (kind, size) in CUES.iter(text):
        at = last + 1 - size
        if kind == "digit":
            if at >= card and (m := CARD.match(text, at)):
                card = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((at, "card", card))
            if at >= ip:
                m = IP.match(text, at)
                ip = m.end() if m else DIGITS.match(text, at).end()
                if m and all(len(n) < 4 and int(n or 0) < 256 for n in (x.lstrip("0") for x in m[0].split("."))):
                    found.append((at, "ip", ip))
        elif kind == "email":
            start = run_start(text, at, email, LOCAL)
            if start < at and (m := HOST.match(text, at)):
                email = m.end()
                found.append((start, "email", email))
        elif kind == "phone":
            if (m := PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((at, "phone", m.end()))
        elif kind == "login":
            if m := LOGIN.match(text, at):
                found.append((m.start(1), "login", m.end(1)))
        elif kind == "account":
            if (m := ACCOUNT.match(text, last + 1)) and (end := account_end(text, *m.span(1))):
                found.append((m.start(1), "account", end))
        elif at >= secret:
            m = ACCESS_KEY.match(text, at) if kind == "key" else SECRET.match(text, last + 1)
            if m:
                start, secret = m.span(0 if kind == "key" else 1)
                if any(map(str.isdigit, text[start:secret])):
                    found.append((start, "secret", secret))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets;
    overlapping spans become one, named by the first."""
    out, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            out += text[end:start], f"<{kind.upper()}>"
        end = max(end, stop)
    return "".join(out) + text[end:]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with spans (kind, start and end in code points, by start) and
    masked, the text with each span replaced by its kind, such as <EMAIL>.

    A null text has no spans and stays null. Columns of the input named spans
    or masked are replaced. Repeated rows are treated alike and stay, and no rows
    give no rows. A text of any length is searched whole.
    """
    kept = [c for c in docs.columns if c.lower() not in ("spans", "masked")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            *columns, texts = batch.columns
            spans, masked = [], []
            for value in texts:
                text = value.as_py()
                found = find_spans(text) if text else []
                spans.append([{"kind": k, "start": a, "end": b} for a, k, b in found])
                masked.append(mask(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(columns + [pa.array(spans, kind), pa.array(masked, pa.string())],
                                             names=[str(k) for k in range(len(columns) + 2)])

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col)).toDF(*map(str, range(len(kept) + 1)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
                       + [f"`{len(kept)}` {SPANS}, `{len(kept) + 1}` string"])
    return source.mapInArrow(run, schema).toDF(*kept, "spans", "masked")
