"""Replacing personal numbers, dates and addresses by pseudonyms of the same form.

Payment cards, telephone and social security numbers, IPv4 addresses and calendar dates are
permuted within their own format by a keyed Feistel network: a valid card number becomes
another valid card number. The permutation depends on the key and the value alone, so equal
values get equal pseudonyms in every document and different values never fall together.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: The Gregorian calendar repeats after 400 years, which have 189 x 773 days.
FIRST_DAY, LAST_DAY, DAY_PARTS = "1800-01-01", "2199-12-31", (189, 773)

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?!-?\d)|(?<![\d/.])\d{1,2}[/.]\d{1,2}[/.]\d{4}(?![/.]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
PHONE = (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![.-]?\d)")
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
FOUND = "|".join((EMAIL, IPV4, DATE, SOCIAL, PHONE, CARD))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _noise(key: Column, kind: str, turn: Column, value: Column) -> Column:
    """A number of up to 60 bits that only the key's holder can tell from the value."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn, value), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(high: Column, low: Column, size_high: Column, size_low: Column, key: Column, kind: str) -> Column:
    """Permute pairs of numbers below the two sizes; a struct ``high, low``."""
    def turn(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, (state["high"] + _noise(key, kind, i, state["low"])) % size_high)
            .otherwise(state["high"]).alias("high"),
            F.when(odd, state["low"])
            .otherwise((state["low"] + _noise(key, kind, i, state["high"])) % size_low).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.array(*map(F.lit, range(1, ROUNDS + 1))), start, turn)


def _permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Permute the strings of decimal digits of one length, from 2 to 30."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda width: F.pow(F.lit(10.0), width).cast("long")
    state = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, n - half),
                    size(half), size(n - half), key, kind)
    # lpad needs a fixed width, so the digits are cut from the end of a padded number.
    pad = lambda value, width: F.right(F.concat(F.lit("0" * 16), value.cast("string")), width)
    return _with(state, lambda s: F.concat(pad(s["high"], half), pad(s["low"], n - half)))


def check_digit(digits: Column) -> Column:
    """The Luhn check digit that belongs behind the digits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, all other characters in place."""
    def char(i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.left(value, i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")


def _card(value: Column, key: Column) -> Column:
    """Another valid card number that starts alike; unchanged if the check digit is wrong."""
    def permuted(digits: Column) -> Column:
        n = F.length(digits)
        new = F.concat(F.left(digits, F.lit(1)), _permuted_digits(F.substr(digits, F.lit(2), n - 2), key, "card"))
        filled = _with(new, lambda body: _refilled(value, F.concat(body, check_digit(body))))
        return F.when(check_digit(F.left(digits, n - 1)) == F.right(digits, F.lit(1)), filled)

    return _with(_digits(value), permuted)


def _phone(value: Column, key: Column) -> Column:
    """Another number under the same country code, equal for all ways of writing it."""
    def permuted(digits: Column) -> Column:
        own = F.right(digits, F.lit(10))
        code = F.left(digits, F.length(digits) - F.length(own))
        return F.concat(code, _with(own, lambda number: _permuted_digits(number, key, "phone")))

    return _with(_with(_digits(value), permuted), lambda new: _refilled(value, new))


def _social(value: Column, key: Column) -> Column:
    new = _with(_digits(value), lambda digits: _permuted_digits(digits, key, "social"))
    return _with(new, lambda digits: _refilled(value, digits))


def _ipv4(value: Column, key: Column) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in range(1, 5)]
    state = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, "ipv4")
    new = _with(state, lambda s: F.concat_ws(
        ".", F.floor(s["high"] / 256), s["high"] % 256, F.floor(s["low"] / 256), s["low"] % 256))
    return F.when(reduce(lambda a, b: a & b, (p <= 255 for p in part)), new)


def _date(value: Column, key: Column) -> Column:
    """Another day in the same notation; unchanged if there is no such day.

    Where a notation leaves it open, the day is taken to come before the month if possible.
    """
    part = [F.regexp_extract(value, r"^(\d+)([-/.])(\d+)[-/.](\d+)$", i) for i in range(1, 5)]
    two = lambda text: F.lpad(text, 2, "0")
    first = F.lit(FIRST_DAY).cast("date")
    orders = [("yyyy-MM-dd", value)] + [
        (pattern, F.concat_ws("-", part[3], two(part[month]), two(part[2 - month])))
        for pattern, month in (("dd MM yyyy", 2), ("MM dd yyyy", 0))]

    def permuted(pattern: str, day: Column) -> Column:
        number = F.datediff(day, first)
        state = feistel(F.floor(number / DAY_PARTS[1]), number % DAY_PARTS[1],
                        F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1]), key, "date")
        new = _with(state, lambda s: F.date_add(first, (s["high"] * DAY_PARTS[1] + s["low"]).cast("int")))
        text = F.translate(F.date_format(new, pattern), " ", "/")
        written = F.when(part[1] == ".", F.translate(text, "/", ".")).otherwise(text)
        return F.when(day.between(FIRST_DAY, LAST_DAY), written)

    return F.coalesce(*(_with(text.try_cast("date"), partial(permuted, pattern)) for pattern, text in orders))


def _email(value: Column, key: Column) -> Column:
    """A mailbox named after a keyed digest of the address, in the same domain."""
    code = F.left(F.sha2(F.concat(key, F.lit("|email|"), F.lower(value)), 256), F.lit(16))
    return F.concat(F.lit("user-"), code, F.lit("@"), F.split_part(value, F.lit("@"), F.lit(-1)))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; the value itself if it fails its format's check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    new = (F.when(value.contains("@"), _email(value, key))
           .when(whole(IPV4), _ipv4(value, key))
           .when(whole(DATE), _date(value, key))
           .when(whole(SOCIAL), _social(value, key))
           .when(whole(PHONE), _phone(value, key))
           .otherwise(_card(value, key)))
    return F.coalesce(new, value)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number ``n_replaced``.

    ``key`` is the secret that fixes the pseudonyms. It reaches the job as a table of one row, so
    that no plan or event log shows it.

    Null texts stay null with 0; texts without such values stay as they are. Whole texts are
    searched. Rows and all other columns stay; a column named ``n_replaced`` is overwritten.
    """
    text = F.col("text").cast("string")
    made_name, key_name = (name + "_" * max(map(len, docs.columns)) for name in ("made", "key"))
    keys = docs.sparkSession.createDataFrame([(key,)], "key string")
    secret = F.col(key_name)

    def made(found: Column) -> Column:
        return _with(F.transform(found, lambda value: pseudonym(value, secret)), lambda new: F.struct(
            F.array_join(F.zip_with(F.split(text, FOUND, -1), F.concat(new, F.array(F.lit(""))),
                                    lambda gap, value: F.concat(gap, value)), "").alias("text"),
            F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda changed: changed)).alias("n")))

    result = F.when(text.rlike(FOUND), _with(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), made)).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("n")))
    return docs.withColumn(key_name, keys.scalar()).withColumn(made_name, result).withColumns(
        {"text": F.col(made_name)["text"], "n_replaced": F.col(made_name)["n"]}).drop(made_name, key_name)
