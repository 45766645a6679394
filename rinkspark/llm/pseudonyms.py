"""Replace personal data by pseudonyms of the same format.

Numbers, dates, addresses and keys are found by pattern and validated.  Each
is then permuted by a keyed Feistel network within the set of values of its
format: digits stay digits, a card number keeps a right check digit, a date
stays a date.  The permutation depends only on the key and the value, so equal
values get equal pseudonyms in all documents and different values different
ones, and only the holder of the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.session import shared_dir, ship_package

ROUNDS = 10
#: Longer strings are permuted symbol by symbol; up to here, their values fit the size limit of ``permute``.
LONG = 24
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

SHORT_NUMBERS = r"""
    (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w.-])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-]))
  | (?P<phone_abroad>(?<![\w])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w))
"""

#: Everything that is replaced; the name of the matching group is the kind.
PRIVATE = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<secret>\bAKIA[0-9A-Z]{16}\b
      | (?<=(?i:password)=)[^\s"']{6,} | (?<=(?i:token)\ =\ ")[^"\s]{16,}(?=") | (?<=(?i:token)=)[^\s"']{16,})
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<date>(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4})(?![\w/-]|\.\d))
  | (?P<card>(?<![\w.-])(?=\d{4})\d(?:[ -]?\d){12,18}(?![\w-]))
  | """ + SHORT_NUMBERS, re.VERBOSE | re.ASCII)
SHORT_NUMBER = re.compile(SHORT_NUMBERS, re.VERBOSE | re.ASCII)


class Permuter:
    """Keyed permutations of values within their formats; with ``undo``, the inverse permutations."""

    def __init__(self, key: bytes, undo: bool = False):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.rounds, self.undo = range(ROUNDS)[::-1 if undo else 1], undo
        self.replace_short = lru_cache(maxsize=1 << 16)(self.replace_value)

    def permute(self, value: int, size: int, kind: str) -> int:
        """Permute 0 .. size - 1 by a Feistel network over two halves, repeated until it lands below ``size``.

        ``size`` is at most 2 ** 128."""
        half = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, half)
            for round_ in self.rounds:
                message = f"{kind}/{size}/{round_}/{left if self.undo else right}".encode()
                mixed = int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=16).digest())
                left, right = ((right - mixed) % half, left) if self.undo else (right, (left + mixed) % half)
            value = left * half + right
            if value < size:
                return value

    def permute_long(self, values: np.ndarray, base: int, kind: str) -> np.ndarray:
        """Permute sequences of numbers below ``base``: each round adds to one half numbers drawn from all of the other."""
        halves = [values[::2].copy(), values[1::2].copy()]
        for round_ in self.rounds:
            changed, other = halves[round_ % 2], halves[1 - round_ % 2]
            message = self.key + f"{kind}/{base}/{len(values)}/{round_}/".encode() + other.astype(np.uint8).tobytes()
            drawn = np.frombuffer(hashlib.shake_256(message).digest(8 * len(changed)), "<u8") % base
            changed += -drawn.astype(np.int64) if self.undo else drawn.astype(np.int64)
            changed %= base
        values = values.copy()
        values[::2], values[1::2] = halves
        return values

    def symbols(self, text: str, alphabet: str, kind: str) -> str:
        """Permute a string over an alphabet within its length."""
        base = len(alphabet)
        if len(text) > LONG:
            values = np.array(list(map(alphabet.index, text)), dtype=np.int64)
            return "".join(map(alphabet.__getitem__, self.permute_long(values, base, kind).tolist()))
        value = 0
        for symbol in text:
            value = value * base + alphabet.index(symbol)
        value = self.permute(value, base ** len(text), kind) if text else 0
        out = []
        for _ in text:
            value, digit = divmod(value, base)
            out.append(alphabet[digit])
        return "".join(reversed(out))

    def by_class(self, text: str, kind: str) -> str:
        """Permute the digits, the small and the capital letters of a text, each among themselves."""
        for alphabet in (DIGITS, LOWER, LOWER.upper()):
            text = refill(text, self.symbols("".join(c for c in text if c in alphabet), alphabet, kind), alphabet)
        return text

    def replace(self, kind: str, text: str) -> str | None:
        """The pseudonym of a found value, or None if it is not valid for its kind."""
        return self.replace_short(kind, text) if len(text) <= 100 else self.replace_value(kind, text)

    def replace_value(self, kind: str, text: str) -> str | None:
        return FORMATS[kind](self, text)


def refill(text: str, symbols: str, alphabet: str) -> str:
    """Put new symbols in the places of the text's symbols from the alphabet, in order."""
    following = iter(symbols)
    return "".join(next(following) if c in alphabet else c for c in text)


def check_digit(payload: str) -> str:
    """The digit that makes a card number's weighted digit sum a multiple of ten."""
    total = 0
    for place, digit in enumerate(reversed(payload)):
        doubled = int(digit) * (2 if place % 2 == 0 else 1)
        total += doubled - 9 * (doubled > 9)
    return str(-total % 10)


def card(permuter: Permuter, text: str) -> str | None:
    """Card numbers keep their first digit and get a right check digit.

    Other long numbers are no match, nor are rows of figures: only the last group of a card number has fewer than
    four digits.
    """
    groups = re.split("[ -]", text)
    digits = "".join(groups)
    if len(digits) < 13 or min(map(len, groups[:-1]), default=4) < 4 or digits[-1] != check_digit(digits[:-1]):
        return None
    payload = digits[0] + permuter.symbols(digits[1:-1], DIGITS, "card")
    return refill(text, payload + check_digit(payload), DIGITS)


def phone(permuter: Permuter, text: str) -> str:
    """The last ten digits are permuted, whatever stands between them; a country code stays."""
    digits = "".join(c for c in text if c in DIGITS)
    kept = max(0, len(digits) - 10)
    return refill(text, digits[:kept] + permuter.symbols(digits[kept:], DIGITS, "phone"), DIGITS)


def address(permuter: Permuter, text: str) -> str:
    value = int.from_bytes(map(int, text.split(".")))
    return ".".join(map(str, permuter.permute(value, 1 << 32, "ip").to_bytes(4)))


def date(permuter: Permuter, text: str) -> str | None:
    """Days of 1900 to 2099 are permuted; impossible dates and other years are no match.

    Day and month order follows the value: the first number is the month only if the second cannot be.
    """
    parts = re.split(r"[-/.]", text)
    numbers = list(map(int, parts))
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if numbers[1] <= 12 else (2, 0, 1)
    try:
        day = datetime.date(*(numbers[i] for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = datetime.date.fromordinal(FIRST_DAY + permuter.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    shown = dict(zip(order, (new.year, new.month, new.day), strict=True))
    mark = re.search(r"[-/.]", text)[0]
    return mark.join(str(shown[i]).zfill(4 if shown[i] == new.year else 2) for i in range(3))


def email(permuter: Permuter, text: str) -> str:
    """The part before the last @ and the names below the top-level domain are permuted in lower case."""
    name, _, domain = text.lower().rpartition("@")
    below, _, top = domain.rpartition(".")
    return f"{permuter.by_class(name, 'name')}@{permuter.by_class(below, 'domain')}.{top}"


def secret(permuter: Permuter, text: str) -> str:
    prefix = "AKIA" if text.startswith("AKIA") else ""
    return prefix + permuter.by_class(text[len(prefix):], "secret")


FORMATS: dict[str, Callable[[Permuter, str], str | None]] = {
    "email": email, "secret": secret, "ip": address, "date": date, "card": card,
    "ssn": lambda permuter, text: refill(text, permuter.symbols(text.replace("-", ""), DIGITS, "ssn"), DIGITS),
    "phone": phone, "phone_abroad": phone,
}


def readings(match: re.Match) -> Iterator[tuple[str, str]]:
    """The kinds and values that may begin where the match does, the match itself first.

    A row of digits may hold a card or phone number and, after a space, other figures.
    """
    value = match[0]
    yield match.lastgroup, value
    if match.lastgroup == "card":
        while " " in value:
            value = value.rpartition(" ")[0]
            yield "card", value
        if short := SHORT_NUMBER.match(match.string, match.start()):
            yield short.lastgroup, short[0]


def pseudonymise(text: str, permuter: Permuter) -> tuple[str, Counter]:
    """The text with all private values replaced, and how many of each kind were."""
    counts: Counter = Counter()
    parts, copied, at = [], 0, 0
    while match := PRIVATE.search(text, at):
        for kind, value in readings(match):
            new = permuter.replace(kind, value)
            if new is not None:
                counts[kind.removesuffix("_abroad")] += 1
                parts += [text[copied:match.start()], new]
                copied = at = match.start() + len(value)
                break
        else:
            # A private value may still begin at a later group of the row.
            at = match.start() + len(match[0].partition(" ")[0])
    return "".join([*parts, text[copied:]]), counts


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Replace private values in ``text``; all columns stay, in the struct ``row``, beside ``replaced``.

    ``replaced`` maps kinds to numbers of replaced values.  Null texts stay
    null, empty ones empty.  Values and texts may have any length.  Repeated
    rows get the same pseudonyms; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permuter = Permuter(key.encode())
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(1):
                new, found = (None, {}) if not text.is_valid else pseudonymise(text.as_py(), permuter)
                texts.append(new)
                counts.append(list(found.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int32()))],
                names=["rest", "text", "replaced"])

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"), "text")
    from pyspark.sql.types import IntegerType, MapType, StringType, StructType
    schema = StructType(list(rows.schema.fields)).add("replaced", MapType(StringType(), IntegerType()))
    swapped = rows.mapInArrow(swap, schema)
    return swapped.select(
        F.struct(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]).alias("row"),
        "replaced")


KEY_SETTING = "spark.rinkspark.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key: the session's setting, or a random one that is kept in the shared folder for later runs.

    Whoever can read the key can undo the pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None)
    if key:
        return key
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/pseudonym-key")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        file = files.create(path, False)
        file.writeUTF(secrets.token_hex(32))
        file.close()
    file = files.open(path)
    key = file.readUTF()
    file.close()
    return key


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of private values, and the number replaced."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_pseudonyms(docs, pseudonym_key(spark)).select(
        "row.doc_id", "row.text", "replaced",
        F.aggregate(F.map_values("replaced"), F.lit(0), lambda a, b: a + b).alias("n_replaced"))
