"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates pass through a keyed permutation of all values of their format (a Feistel
network), so equal values get equal pseudonyms in every document and different values different
ones. Phone numbers stay phone numbers, dates stay dates, card and account numbers stay valid.
Addresses and secrets, which are no numbers, become keyed digests. All of it is column
expressions, which Spark runs without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for, in this order where several begin at the same place.
PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}\b|\b[0-9A-Fa-f]{32,128}\b|\bgh[a-z]_[0-9A-Za-z]{36}\b",
    "iban": r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "date": r"\d{4}-\d{2}-\d{2}\b|\d{2}\.\d{2}\.\d{4}\b|\d{2}/\d{2}/\d{4}\b",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b|\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}\b",
    "number": r"\d(?:[ -]?\d){8,18}\b",
}
ANY = r"(?<![\w.%+-])(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + r")|(?<=[ \t\n(:=])\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}\b"
_DAY_0 = "1800-01-01"


def _feistel(a: Column, b: Column, size_a: Column, size_b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs ``(a, b)`` with a below ``size_a`` and b below ``size_b``:
    in turn each half is shifted by a keyed digest of the other."""

    def shift(x: Column, i: Column) -> Column:
        text = F.concat_ws("|", F.lit(f"{key}|{kind}"), size_a.cast("string"), size_b.cast("string"), i.cast("string"), x.cast("string"))
        return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 12), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        left = F.struct(F.pmod(s["a"] + shift(s["b"], i), size_a).alias("a"), s["b"].alias("b"))
        right = F.struct(s["a"].alias("a"), F.pmod(s["b"] + shift(s["a"], i), size_b).alias("b"))
        return F.when(i % 2 == 0, left).otherwise(right)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(a.alias("a"), b.alias("b")), step)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A pseudonym of as many digits (1 to 36) for a text of digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    a = F.coalesce(F.substring(digits, F.lit(1), half).cast("long"), F.lit(0).cast("long"))
    b = F.substring(digits, half + 1, rest).cast("long")
    return _let(_feistel(a, b, power(half), power(rest), key, kind), lambda s: F.concat(F.when(half > 0, F.lpad(s["a"].cast("string"), half, F.lit("0"))).otherwise(""), F.lpad(s["b"].cast("string"), rest, F.lit("0"))))


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` a valid card number if it is appended (Luhn's rule)."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)).otherwise(d.cast("int")))
    return F.pmod(F.lit(0) - F.aggregate(doubled, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))), F.lit(10)).cast("string")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("at"))

    def step(s: Column, c: Column) -> Column:
        number = c.between("0", "9")
        return F.struct(F.concat(s["done"], F.when(number, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("done"), (s["at"] + F.when(number, 1).otherwise(0)).alias("at"))

    return F.aggregate(F.split(form, ""), start, step, lambda s: s["done"])


def _number(text: Column, key: str) -> Column:
    """Any number with separators; a valid card number gets a valid one."""

    def own(d: Column) -> Column:
        body = F.substring(d, F.lit(1), F.length(d) - 1)
        card = F.length(d).between(13, 19) & (check_digit(body) == F.substring(d, -1, 1))
        new = _let(permuted_digits(body, key, "card"), lambda x: F.concat(x, check_digit(x)))
        phone = F.length(d) == 10  # the same phone number is also written without separators
        return F.when(card, new).when(phone, permuted_digits(d, key, "phone")).otherwise(permuted_digits(d, key, "number"))

    return _refilled(text, _let(F.regexp_replace(text, r"\D", ""), own))


def _phone(text: Column, key: str) -> Column:
    """The last ten digits are permuted (all, if fewer); a country code before them stays."""
    own = lambda d: F.concat(F.substring(d, F.lit(1), F.length(d) - 10), permuted_digits(F.substring(d, F.greatest(F.length(d) - 9, F.lit(1)), F.lit(10)), key, "phone"))
    return _refilled(text, _let(F.regexp_replace(text, r"\D", ""), own))


def account_check(country: Column, account: Column) -> Column:
    """The two check digits of an international account number (ISO 7064, modulo 97)."""

    def step(rest: Column, c: Column) -> Column:
        number = c.between("0", "9")
        value = F.when(number, c.try_cast("int")).otherwise(F.ascii(c) - 55)
        return F.pmod(rest * F.when(number, 10).otherwise(100) + value, F.lit(97))

    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), step)
    return F.lpad((F.lit(98) - rest).cast("string"), 2, F.lit("0"))


def _account(text: Column, key: str) -> Column:
    """A valid account number of the same country and form; its letters stay."""

    def own(account: Column) -> Column:
        new = permuted_digits(F.regexp_replace(account, r"\D", ""), key, "account")
        return _let(new, lambda d: F.concat(account_check(F.substring(text, 1, 2), _refilled(account, d)), d))

    return _refilled(text, _let(F.substring(F.replace(text, F.lit(" ")), F.lit(5), F.length(text)), own))


def _address(text: Column, key: str) -> Column:
    """An IPv4 address; null if a part exceeds 255."""
    x = F.transform(F.split(text, r"\."), lambda p: p.cast("long"))
    size = F.lit(1 << 16).cast("long")
    new = _let(_feistel(x[0] * 256 + x[1], x[2] * 256 + x[3], size, size, key, "address"), lambda s: F.concat_ws(".", F.shiftright(s["a"], 8), s["a"] % 256, F.shiftright(s["b"], 8), s["b"] % 256))
    return F.when(F.array_max(x) < 256, new)


def _date(text: Column, key: str) -> Column:
    """A calendar day from 1800 on, for 400 x 400 days; null if there is no such day."""
    form = F.when(text.contains("-"), "yyyy-MM-dd").when(text.contains("."), "dd.MM.yyyy").when(F.substring(text, 4, 2) > "12", "MM/dd/yyyy").otherwise("dd/MM/yyyy")
    iso = F.when(text.contains("-"), text).when(form == "MM/dd/yyyy", F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))).otherwise(
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    )
    day, size = F.datediff(F.try_to_date(iso), F.lit(_DAY_0).cast("date")).cast("long"), F.lit(400).cast("long")
    new = _let(_feistel(F.floor(day / 400), day % 400, size, size, key, "date"), lambda s: F.date_add(F.lit(_DAY_0).cast("date"), (s["a"] * 400 + s["b"]).cast("int")))
    parts = _let(new, lambda d: F.when(form == "yyyy-MM-dd", F.date_format(d, "yyyy-MM-dd")).when(form == "dd.MM.yyyy", F.date_format(d, "dd.MM.yyyy")).when(form == "MM/dd/yyyy", F.date_format(d, "MM/dd/yyyy")).otherwise(F.date_format(d, "dd/MM/yyyy")))
    return F.when(day.between(0, 400 * 400 - 1), parts)


def _digest(text: Column, key: str, n: int) -> Column:
    return F.substring(F.sha2(F.concat(F.lit(f"{key}|"), text).cast("binary"), 256), 1, n)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data."""
    like = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(like("email"), F.concat(F.lit("u"), _digest(F.lower(found), key, 12), F.lit("@mail.invalid")))
        .when(like("secret"), F.concat(F.lit("<secret "), _digest(found, key, 12), F.lit(">")))
        .when(like("iban"), _account(found, key))
        .when(like("date"), F.coalesce(_date(found, key), _number(found, key)))
        .when(like("address"), F.coalesce(_address(found, key), _number(found, key)))
        .when(like("phone") | found.startswith("+"), _phone(found, key))
        .otherwise(_number(found, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in its text replaced, and on request a column with the number
    of replacements. Other columns stay; one named ``count_col`` is replaced. A null text stays
    null (with no replacements), a text without personal data stays as it is."""
    text = F.col(text_col)
    some = text.rlike("[0-9@]|AKIA|gh[a-z]_|[A-Fa-f]{32}")
    found = F.when(some, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    name = "__found"
    while name in docs.columns:
        name += "_"
    held = docs.withColumn(name, found)
    between = F.split(text, ANY)
    joined = F.array_join(F.zip_with(F.concat(F.array(F.lit("")), F.transform(name, lambda x: pseudonym(x, key))), between, lambda x, rest: F.concat(x, rest)), "")
    if count_col:
        held = held.withColumn(count_col, F.coalesce(F.size(F.col(name)), F.lit(0)))
    return held.withColumn(text_col, F.when(F.size(name) > 0, joined).otherwise(text)).drop(name)
