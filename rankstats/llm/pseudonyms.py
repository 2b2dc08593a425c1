"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates and e-mail
addresses are found by pattern and validated. Each is replaced by another valid value of
the same format, chosen by a keyed Feistel permutation: different values never meet, and
equal values get equal pseudonyms in every document, so records stay linked.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

# Characters of mail addresses: letters of the alphabets that put spaces between words, from
# accented Latin to the scripts of India, and Korean. In other scripts the words before an
# address would count as part of it. Plain ranges are searched faster than classes of letters.
MAIL_LETTERS = r"\w\-\u00c0-\u0dff\u1e00-\u1fff\uac00-\ud7a3"

# One alternative per format, tried in this order where a word begins. Possessive
# quantifiers keep the search linear in texts without white space.
PATTERN = "|".join(
    [
        rf"(?<![{MAIL_LETTERS}.%+])[{MAIL_LETTERS}.%+]++@[{MAIL_LETTERS}]++(?:\.[{MAIL_LETTERS}]++)+",
        r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
        r"(?<!\w)\d{4}-\d\d-\d\d(?!-?\w)",
        r"(?<!\w)\d\d([./])\d\d\1\d{4}(?!\w)",
        r"(?<!\w)\d{3}-\d\d-\d{4}(?!-?\w)",
        r"(?<!\w)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\w)",
        # Numbers of other countries have 8 to 15 digits.
        r"(?<![\w+])\+[2-9](?:[ .-]?\(?\d\)?){7,14}(?!\w)",
        # Any area code where the number is written as a phone number. Ten digits in a row that
        # begin with 0 or 1 are more often a time or an id.
        r"(?<!\w)\+1[ .-]?\(?\d{3}\)?[ .-]?[2-9]\d\d[ .-]?\d{4}(?!\w)",
        r"(?<!\w)(?:1[ .-]?)?\(?(?:[2-9]\d\d|\d{3}(?=[) .-]))\)?[ .-]?[2-9]\d\d[ .-]?\d{4}(?!\w)",
    ]
)

# Country codes of one and two digits after the plus sign; all others have three.
COUNTRY_CODE = r"^(7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Letters and digits by kind, as ranges of characters. In mail names each changes within its own.
KINDS = [
    ("0", "9"), ("A", "Z"), ("a", "z"), ("À", "Ö"), ("Ø", "Þ"), ("ß", "ö"), ("ø", "ÿ"), ("Ā", "ſ"),
    ("Α", "Ρ"), ("Σ", "Ω"), ("α", "ω"), ("А", "Я"), ("а", "я"), ("א", "ת"), ("ء", "غ"), ("ف", "ي"),
    ("अ", "ह"), ("가", "힣"),
]

# Months from 1900 to 2099, and the days of a month after the twelfth.
_LATE_DAYS = (2400, 19)

# Draws until a day exists in its month. About one in twelve doesn't.
_WALK = 16

# Days from 1900-01-01 to 2099-12-31 number 17 * 4297.
_DAYS = (17, 4297)


def _draw(key: str, *parts: Column | str) -> Column:
    """A keyed number below 2^60."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, sizes: tuple, key: str) -> Column:
    """``struct<l, r>``: a keyed permutation of pairs with l < sizes[0] and r < sizes[1].

    Each round adds to one half a number drawn from the other, in turn.
    """
    a, b = (F.lit(s).cast("long") if isinstance(s, int) else s.cast("long") for s in sizes)
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        draw = _draw(key, turn.cast("string"), F.when(even, pair["r"]).otherwise(pair["l"]).cast("string"))
        return F.struct(
            F.when(even, (pair["l"] + draw) % a).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise((pair["r"] + draw) % b).alias("r"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, other characters kept."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        digit = char.between("0", "9") & (char != "")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], 1)).otherwise(char)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(value, ""), start, put, lambda done: done["text"])


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _shuffled(digits: Column, key: str) -> Column:
    """Another string of as many digits, at least two."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    pair = permuted(left.cast("long"), right.cast("long"), (F.pow(F.lit(10), half), F.pow(F.lit(10), rest)), key)
    return F.transform(F.array(pair), lambda p: F.concat(_digits(p["l"], half), _digits(p["r"], rest)))[0]


def _card(value: Column, digits: Column, key: str) -> Column:
    """The first digit stays, the check digit follows from the others."""
    size = F.length(digits)
    middle = _shuffled(F.substring(digits, F.lit(2), size - 2), key + ":card")
    body = F.array(F.concat(F.substring(digits, 1, 1), middle))
    checks = F.sequence(F.lit(0), F.lit(9)).cast("array<string>")
    full = F.transform(body, lambda b: F.concat(b, F.filter(checks, lambda c: _luhn(F.concat(b, c)))[0]))[0]
    return F.when((size >= 13) & (size <= 19) & _luhn(digits), _refilled(value, full))


def _foreign_phone(value: Column, digits: Column, key: str) -> Column:
    """The country code and the digit after it stay."""
    kept = F.length(F.regexp_extract(digits, COUNTRY_CODE, 1)) + 1
    country = F.substring(digits, F.lit(1), kept)
    rest = _shuffled(F.substring(digits, kept + 1, F.length(digits)), key + ":abroad")
    return _refilled(value, F.concat(country, rest))


def _phone(value: Column, digits: Column, key: str) -> Column:
    """Exchange codes go on beginning with 2 to 9, area codes with 0 or 1 or with 2 to 9; a country code stays."""
    local = F.right(digits, F.lit(10))
    line = F.substring(local, 4, 7).cast("long") - 2_000_000
    area = F.substring(local, 1, 3).cast("long")
    low = F.when(area < 200, 0).otherwise(200)
    areas = F.when(area < 200, 200).otherwise(800)
    pair = permuted(area - low, line, (areas, 8_000_000), key + ":phone")
    new = F.transform(F.array(pair), lambda p: F.concat(_digits(p["l"] + low, 3), (p["r"] + 2_000_000).cast("string")))[0]
    return _refilled(value, F.concat(F.when(F.length(digits) > 10, "1").otherwise(""), new))


def _social(value: Column, digits: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001, as issued."""
    area, group, serial = (F.substring(digits, *at).cast("long") for at in ((1, 3), (4, 2), (6, 4)))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    left = area - 1 - (area > 666).cast("long")
    pair = permuted(left, (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key + ":social")

    def written(p: Column) -> Column:
        area = p["l"] + 1 + (p["l"] >= 665).cast("long")
        return F.concat(_digits(area, 3), _digits(F.floor(p["r"] / 9999) + 1, 2), _digits(p["r"] % 9999 + 1, 4))

    return F.when(issued, _refilled(value, F.transform(F.array(pair), written)[0]))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.").cast("array<long>")
    pair = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key + ":address")
    octets = F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", *(F.floor(p[h] / d).cast("long") % 256 for h in ("l", "r") for d in (256, 1))),
    )
    return F.when(F.forall(part, lambda o: o < 256), octets[0])


def _day_number(year: Column, month: Column, day: Column) -> Column:
    """Days since 1900-01-01, NULL for a date that doesn't exist."""
    return F.date_diff(F.concat_ws("-", year, month, day).try_cast("date"), F.lit("1900-01-01").cast("date")).cast("long")


def _late_date(year: Column, month: Column, day: Column, key: str) -> Column:
    """``struct<l, r>``: another month and day for a day after the twelfth, as months since 1900 and day - 13.

    Days that don't exist in their month are permuted on, so no two dates meet.
    """
    start = F.struct(((year.cast("long") - 1900) * 12 + month.cast("long") - 1).alias("l"), (day.cast("long") - 13).alias("r"))

    def real(pair: Column) -> Column:
        first = F.add_months(F.lit("1900-01-01").cast("date"), pair["l"].cast("int"))
        return pair["r"] + 13 <= F.day(F.last_day(first))

    def step(pair: Column, turn: Column) -> Column:
        return F.when((turn > 1) & real(pair), pair).otherwise(permuted(pair["l"], pair["r"], _LATE_DAYS, key))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), start, step)


def _date(value: Column, digits: Column, key: str) -> Column:
    """Year first, or day first between dots, or month first between slashes; 1900 to 2099.

    Where day and month stand the other way round, which shows if the day is above 12, they
    stay so: such dates are permuted among themselves.
    """
    at = {"-": (1, 5, 7, "yyyyMMdd"), ".": (5, 3, 1, "ddMMyyyy"), "/": (5, 1, 3, "MMddyyyy")}
    found = F.lit(None).cast("string")
    for mark, (*places, form) in at.items():
        year, month, day = (F.substring(digits, p, 4 if k == 0 else 2) for k, p in enumerate(places))
        number = _day_number(year, month, day)
        pair = permuted(F.floor(number / _DAYS[1]), number % _DAYS[1], _DAYS, key + ":date")
        new = F.transform(
            F.array(pair),
            lambda p: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), (p["l"] * _DAYS[1] + p["r"]).cast("int")), form),
        )
        known = F.when(number.between(0, _DAYS[0] * _DAYS[1] - 1), _refilled(value, new[0]))
        if mark != "-":
            parts = ("r", "l") if mark == "/" else ("l", "r")
            swapped = _day_number(year, day, month).isNotNull() & (month > "12") & year.between("1900", "2099")
            late = F.transform(
                F.array(_late_date(year, day, month, key + ":late" + mark)),
                lambda p: F.concat(
                    *(_digits(p["r"] + 13 if part == "r" else p["l"] % 12 + 1, 2) for part in parts),
                    (F.floor(p["l"] / 12) + 1900).cast("string"),
                ),
            )
            known = F.coalesce(known, F.when(swapped, _refilled(value, late[0])))
        found = F.when(F.contains(value, F.lit(mark)), known).otherwise(found)
    return found


def _character(code: Column) -> Column:
    """The character of a code below 65536."""
    return F.decode(F.unhex(F.lpad(F.hex(code.cast("long")), 4, "0")), "UTF-16BE")


def _mail(value: Column, key: str) -> Column:
    """Letters and digits before the @ change within their kind; everything else stays."""
    kinds = F.array(*[F.struct(F.lit(ord(a)).alias("low"), F.lit(ord(b)).alias("high")) for a, b in KINDS])
    name = F.substring_index(value, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("l"), F.substring(name, half + 1, F.length(name)).alias("r"))

    def shifted(text: Column, other: Column, turn: Column) -> Column:
        def char(c: Column, i: Column) -> Column:
            draw = _draw(key + ":mail", turn.cast("string"), i.cast("string"), other)
            code = F.ascii(c)
            own = F.filter(kinds, lambda k: code.between(k["low"], k["high"]))
            moved = F.transform(own, lambda k: _character(k["low"] + (code - k["low"] + draw) % (k["high"] - k["low"] + 1)))
            return F.coalesce(F.get(moved, F.lit(0)), c)

        return F.array_join(F.transform(F.split(text, ""), char), "")

    def step(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        moved = shifted(F.when(even, pair["l"]).otherwise(pair["r"]), F.when(even, pair["r"]).otherwise(pair["l"]), turn)
        return F.struct(F.when(even, moved).otherwise(pair["l"]).alias("l"), F.when(even, pair["r"]).otherwise(moved).alias("r"))

    new = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, step, lambda p: F.concat(p["l"], p["r"]))
    return F.concat(new, F.substring(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails validation stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    new = (
        F.when(F.contains(value, F.lit("@")), _mail(value, key))
        .when(value.rlike(r"^\d+(\.\d+){3}$"), _address(value, key))
        .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})$"), _date(value, digits, key))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, digits, key))
        .when(value.rlike(r"^\+[2-9]"), _foreign_phone(value, digits, key))
        .when(size >= 13, _card(value, digits, key))
        .when(size.isin(10, 11), _phone(value, digits, key))
    )
    return F.coalesce(new, value)


def with_pseudonyms(df: DataFrame, text: str, key: str, found: str = "pii_found") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and the number of changed values as ``found``.

    ``key`` is the secret that fixes the permutation. A NULL text stays NULL, with 0 found. A
    column of ``df`` named ``found`` is replaced.
    """
    values = df.withColumn("_values", F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    values = values.withColumn("_new", F.transform("_values", lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with("_values", "_new", lambda a, b: a != b), lambda c: c))
    joined = F.zip_with(F.split(text, PATTERN, -1), "_new", lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    return (
        values.withColumn(found, F.coalesce(F.when(F.size("_values") > 0, changed), F.lit(0)))
        .withColumn(text, F.when(F.size("_values") > 0, F.array_join(joined, "")).otherwise(F.col(text)))
        .drop("_values", "_new")
    )


def secret_key(spark: SparkSession) -> str:
    """The session's ``rankstats.pseudonymKey``; where it is unset, a new random key.

    Only runs with the same key give the same pseudonyms.
    """
    return spark.conf.get("rankstats.pseudonymKey", None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_pseudonyms(docs, "text", secret_key(spark))
