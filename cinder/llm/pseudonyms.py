"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each recognised value is checked first (card numbers by their check digit, dates against the calendar),
then moved to another value of the same format by a keyed Feistel permutation. A permutation never maps
two values to one, so equal values stay equal in all documents and different ones stay different, and a
pseudonym passes the same checks as the original. Numbers that fail their check stay as they are.

A number or word beside a value can look like a part of it, as in a card number followed by its expiry date.
So where a run of groups is no valid value, shorter runs of its groups are tried.

Phone numbers are found with a country code, with an area code in brackets or after the trunk prefix 0, and in
the North American form; dates also with English, German, French and Spanish names of months.

Null texts stay null; texts without such values stay as they are, with 0 replacements.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import sha256, shake_256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
KEY_SETTING = "spark.cinder.pseudonymKey"

_MONTHS = [names.split() for names in (
    "january february march april may june july august september october november december",
    "jan feb mar apr may jun jul aug sep oct nov dec", "jan feb mar apr may jun jul aug sept oct nov dec",
    "januar februar märz april mai juni juli august september oktober november dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre")]
_MONTH = "(?iu:" + "|".join(sorted({name for names in _MONTHS for name in names}, key=len, reverse=True)) + ")"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th|er)?"
_NAMED_DATE = rf"""{_DAY}(?:\.?[ ](?:of[ ]|de[ ])?|-){_MONTH}(?:\.?,?[ ](?:de[ ])?|-)[0-9]{{4}}
      |{_MONTH}\.?[ ]{_DAY},?[ ][0-9]{{4}}"""
_AREA_PHONE = r"\([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4}"
_NATIONAL_PHONE = r"""(?:1-)?[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}|(?:1\.)?[2-9][0-9]{2}\.[0-9]{3}\.[0-9]{4}
      |(?<![0-9][ ])(?:1[ ])?[2-9][0-9]{2}[ ][0-9]{3}[ -][0-9]{4}(?![ ][0-9])
      |(?<![0-9][ ])0[1-9](?:(?:[ ][0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})(?![ ][0-9])
      |(?!(?<=[0-9][ ])[0-9]{4}[ ][0-9]{4})(?:\(0[1-9][0-9]{0,4}\)[ ]?|0[1-9][0-9]{0,4}(?:[ ]?[/-][ ]?|[ .]))[1-9][0-9]{2,7}(?:[ .-][0-9]{2,5}){0,3}"""

_MAY_HOLD_VALUES = re.compile("[0-9@]")
_VALUES = re.compile(rf"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}})
  | (?P<secret>(?<![A-Za-z0-9])AKIA[A-Z0-9]{{16}}(?![A-Za-z0-9])
      |(?<=password=)[A-Za-z0-9]{{12,}}|(?<=token[ ]=[ ]")[A-Za-z0-9]{{12,}}|(?<=token=)[A-Za-z0-9]{{12,}})
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))
  | (?P<ip>(?<![\w.])[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![\w]|\.[0-9]))
  | (?P<date>(?<![\w./-])(?:[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}
      |[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})(?![\w/-])
      |(?<![\w./-])(?:{_NAMED_DATE})(?![\w/-]))
  | (?P<phone>(?<![\w+])\+[0-9]{{1,3}}[ ]?(?:\([0-9]{{2,4}}\)|[0-9]{{2,4}})(?:[ -]?[0-9]{{2,4}}){{2,4}}(?![\w-])
      |(?<![\w+])\+[0-9]{{1,3}}(?:(?:-[0-9]{{2,4}}){{2,5}}|(?:\.[0-9]{{2,4}}){{3,5}}|[ ][0-9](?:[ ][0-9]{{2,4}}){{2,4}})(?![\w-])
      |(?<![\w+]){_AREA_PHONE}(?![\w-])
      |(?<![\w+-])(?<![0-9][./])(?:{_NATIONAL_PHONE})(?![\w-]|[./][0-9]))
  | (?P<ssn>(?<![\w-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![\w-]))
  | (?P<card>(?<![\w-])[0-9](?:[ -]?[0-9]){{12,18}}(?![\w-]))
""", re.VERBOSE | re.ASCII)
_NATIONAL = re.compile(_NATIONAL_PHONE, re.VERBOSE | re.ASCII)
_FIRST_GROUP = re.compile(r"\W*\w+", re.ASCII)

# first digits and lengths of the card numbers that issuers give out
_ISSUED = re.compile(r"""4(?:\d{12}|\d{15}|\d{18}) | (?:5[1-5]|2[2-7]|8[12]|97)\d{14} | (?:1\d|3[47])\d{13}
  | 3[0689]\d{12,17} | 35\d{14,17} | (?:5[06-9]|6\d)\d{11,17}""", re.VERBOSE)
_IBAN_LENGTHS = {country: int(length) for length, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA "
    "30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Map 0 <= value < size one-to-one onto the same range.

    A balanced Feistel network permutes the next power of four; results outside the range are
    permuted again until they fall inside, which keeps the mapping one-to-one.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            seal = shake_256(b"|".join([key, kind.encode(), str(size).encode(), bytes([turn]),
                                        right.to_bytes(width, "big")])).digest(width)
            left, right = right, left ^ (int.from_bytes(seal, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def scramble(text: str, key: bytes, kind: str) -> str:
    """Permute the letters and digits of a string; other characters, case and length stay."""
    groups = [(48, 10) if c in "0123456789" else (97, 26) if "a" <= c <= "z" else (65, 26)
              for c in text if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for (first, count), c in zip(groups, (c for c in text if c.isascii() and c.isalnum())):
        value, size = value * count + ord(c) - first, size * count
    value = permute(value, size, key, kind)
    made = []
    for first, count in reversed(groups):
        value, digit = divmod(value, count)
        made.append(chr(first + digit))
    return "".join(made.pop() if c.isascii() and c.isalnum() else c for c in text)


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn's rule)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _like(pattern: str, digits: str) -> str:
    """Put digits into the places that a value's own digits have."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    # the first digit names the issuer's industry and stays
    moved = digits[0] + scramble(digits[1:-1], key, "card")
    return _like(value, moved + check_digit(moved))


def _phone(value: str, key: bytes) -> str | None:
    kept = re.match(r"\+[0-9]{1,3}(?=[ (.-])|", value)[0]
    count = len(re.sub(r"\D", "", value))
    if value[0] == "+" or re.fullmatch(_AREA_PHONE, value, re.VERBOSE):
        return kept + scramble(value[len(kept):], key, "phone") if 7 <= count <= 15 else None
    if not 9 <= count <= 12 or not _NATIONAL.fullmatch(value):
        return None
    kept = re.match(r"\(?0|1[ .-]|", value)[0]
    made = kept + scramble(value[len(kept):], key, "phone")
    while not _NATIONAL.fullmatch(made):  # permuted again until it is a phone number
        made = kept + scramble(made[len(kept):], key, "phone")
    return made


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


def _iban(value: str, key: bytes) -> str | None:
    flat = value.replace(" ", "")
    if _iban_check(flat[:2], flat[4:]) != flat[2:4]:
        return None
    moved = scramble(flat[4:], key, "iban")
    made = iter(flat[:2] + _iban_check(flat[:2], moved) + moved)
    return "".join(c if c == " " else next(made) for c in value)


def _ip(value: str, key: bytes) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    moved = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _ssn(value: str, key: bytes) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = area - 1 - (area > 666)
    moved = permute((areas * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "ssn")
    (area, group), serial = divmod(moved // 9999, 99), moved % 9999
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _moved_day(day: date, key: bytes) -> date | None:
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    return FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date"))


def _ordinal(day: int, ending: str) -> str:
    """The ending of a day's number, in the language of another day's ending."""
    if ending in ("", "er"):
        return ending if day == 1 else ""
    return "th" if day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _named_date(value: str, name: str, key: bytes) -> str | None:
    """Move a date that has the month's name; spelling, order and punctuation stay."""
    names = next(names for names in _MONTHS if name.lower() in names)
    number, ending = re.search(r"(?<![0-9])([0-9]{1,2})(st|nd|rd|th|er|)(?![0-9])", value).groups()
    try:
        moved = _moved_day(date(int(value[-4:]), names.index(name.lower()) + 1, int(number)), key)
    except ValueError:
        return None
    if moved is None:
        return None
    month = names[moved.month - 1]
    month = month.upper() if name.isupper() else month.capitalize() if name[0].isupper() else month
    day = f"{moved.day:02d}" if number[0] == "0" else str(moved.day)
    return value[:-4].replace(name, month, 1).replace(number + ending, day + _ordinal(moved.day, ending), 1) + str(moved.year)


def _date(value: str, key: bytes) -> str | None:
    if name := re.search(_MONTH, value):
        return _named_date(value, name[0], key)
    mark = re.search(r"\D", value)[0]
    parts = value.split(mark)
    orders = {"-": ((0, 1, 2),), ".": ((2, 1, 0),), "/": ((2, 0, 1), (2, 1, 0))}[mark]
    for order in orders:  # month first, or day first where only that is a date
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        moved = _moved_day(day, key)
        if moved is None:
            return None
        made = [""] * 3
        for i, number in zip(order, (moved.year, moved.month, moved.day)):
            padded = len(parts[i]) > 1 or any(p.startswith("0") for p in parts)
            made[i] = f"{number:02d}" if padded else str(number)
        return mark.join(made)
    return None


def _email(value: str, key: bytes) -> str:
    name, _, host = value.partition("@")
    return f"{scramble(name, key, 'email')}@{host}"


def _secret(value: str, key: bytes) -> str:
    kept = "AKIA" if value.startswith("AKIA") else ""
    return kept + scramble(value[len(kept):], key, "secret")


_FORMATS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "phone": _phone,
    "ssn": _ssn, "card": _card}


def _runs(kind: str, value: str, beside_number: bool) -> list[tuple[int, int]]:
    """Start and end of the runs of a value's groups that may be the value itself, likeliest first."""
    whole = (0, len(value))
    if kind not in ("card", "iban", "phone"):
        return [whole]
    ends = [len(value), *(i for i in range(len(value) - 1, 0, -1) if value[i] in " -")]
    if kind == "iban":
        length = _IBAN_LENGTHS.get(value[:2])
        return [(0, end) for end in sorted(ends, key=lambda end: end - value.count(" ", 0, end) != length)]
    if kind == "phone":
        return [(0, end) for end in ends]
    starts = [0, *(i + 1 for i, c in enumerate(value) if c == "-")]
    issued = [(a, b) for a in starts for b in ends
              if value[a:a + 4].isdigit() and _ISSUED.fullmatch(re.sub(r"\D", "", value[a:b]))]
    # in a row of numbers every tenth run has a fitting check digit, so only numbers written like issued ones count
    return issued if beside_number else [*issued, whole]


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not _MAY_HOLD_VALUES.search(text):
        return text, 0
    parts, replaced, done, at, tried = [], 0, 0, 0, 0
    while found := _VALUES.search(text, at):
        kind, start = found.lastgroup, found.start()
        for a, b in _runs(kind, found[0], start < tried):
            made = _FORMATS[kind](found[0][a:b], key)
            if made is not None:
                parts += text[done:start + a], made
                replaced += 1
                done = at = start + b
                break
        else:  # another value may begin at the next group
            at, tried = _FIRST_GROUP.match(text, start).end(), max(tried, found.end())
    return "".join([*parts, text[done:]]), replaced


def session_key(spark: SparkSession) -> bytes:
    """The key named by ``spark.cinder.pseudonymKey``, or a new one whose pseudonyms cannot be repeated."""
    stated = spark.conf.get(KEY_SETTING, None)
    return sha256(stated.encode()).digest() if stated else secrets.token_bytes(32)


def pseudonyms(text: Column | str, key: bytes) -> Column:
    """Struct (text, replaced) per text."""

    @F.arrow_udf("text string, replaced int")
    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else pseudonymize(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([n for _, n in done], pa.int32())], ["text", "replaced"])

    return replace(text)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and the number of values replaced."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonyms("text", session_key(spark)).alias("done")).select("doc_id", "done.*")
