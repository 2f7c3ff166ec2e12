"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A value becomes a list of small numbers, each with its own range: the digits of a card number, the
four parts of an IPv4 address, the letters before the @ of an address. A Feistel network with a
secret key permutes all values of that shape. Each round shifts one half of the list, within the
ranges, by amounts drawn from a keyed hash of the other half. So two values never share a pseudonym,
the same value gets the same one in every document and run, and the key holder can undo it.

Card numbers keep their check digit right, dates stay dates, and separators stay where they are. A
number with a wrong check digit is no card number (but an order number, a time or another id) and stays
as it is. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# What each kind of value looks like, in the order in which they are tried.
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "date": r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    # Other groups of four digits may stand before or after those of a card number.
    "card": r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3,999}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
}
_CARD = r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$"
_CARD_LENGTH = 19  # at most, with separators
PATTERN = r"(?<![0-9A-Za-z])(?:" + "|".join(KINDS.values()) + r")(?![0-9A-Za-z])"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DATE_SIDE = 270  # 270 * 270 days are close to 200 years
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _permute(key: str, kind: str, units: Column) -> Column:
    """Permute an array of structs of a value ``v`` and the size ``m`` of its range."""
    def turn(state: Column, step: Column) -> Column:
        fixed = F.array_join(F.transform(state["r"], lambda u: u["v"].cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), fixed).cast("binary"), 256)

        def shifted(drawn: Column) -> Column:
            return F.transform(state["l"], lambda u, at: F.struct(
                ((u["v"] + F.conv(F.substr(drawn, at * 4 + 1, F.lit(4)), 16, 10).cast("int")) % u["m"]).alias("v"),
                u["m"].alias("m")))

        def enough(first: Column) -> Column:
            """Four signs for every place; a digest has them for 16 places, so longer values draw more."""
            more = F.transform(F.sequence(F.lit(1), F.ceil(F.size(state["l"]) / 16).cast("int")),
                               lambda k: F.sha2(F.concat(first, k.cast("string")).cast("binary"), 256))
            return F.when(F.size(state["l"]) > 16, F.array_join(more, "")).otherwise(first)

        return F.struct(state["r"].alias("l"), _let(_let(digest, enough), shifted).alias("r"))

    def rounds(u: Column) -> Column:
        half = F.ceil(F.size(u) / 2).cast("int")
        start = F.struct(F.slice(u, F.lit(1), half).alias("l"), F.slice(u, half + 1, F.size(u) - half).alias("r"))
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: F.concat(s["l"], s["r"]))

    return _let(units, rounds)


def _alphabet(sign: Column, letters: int) -> Column:
    return (F.when(sign.between("0", "9"), F.lit(_DIGITS)).when(sign.between("a", "z"), F.lit(_LOWER[:letters]))
            .otherwise(F.lit(_UPPER[:letters])))


def _signs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.substr(value, at, F.lit(1)))


def _permute_signs(key: str, kind: str, signs: Column, letters: int = 26) -> Column:
    """Permute an array of digits and letters; each stays a digit or a letter of its case."""
    units = F.transform(signs, lambda c: F.struct(
        (F.instr(_alphabet(c, letters), c) - 1).alias("v"), F.length(_alphabet(c, letters)).alias("m")))
    return F.zip_with(signs, _permute(key, kind, units),
                      lambda c, u: F.substr(_alphabet(c, letters), u["v"] + 1, F.lit(1)))


def _in_place(value: Column, change: Callable[[Column], Column]) -> Column:
    """Change the digits and letters of a value and leave all other signs where they are."""
    signs = F.regexp_replace(value, "[^0-9A-Za-z]", "")
    between = F.split(value, "[0-9A-Za-z]")
    return _let(signs, lambda s: F.array_join(F.zip_with(
        between, _let(_signs(s), change), lambda gap, sign: F.concat(gap, F.coalesce(sign, F.lit("")))), ""))


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number right, for the array of the digits before it."""
    def add(total: Column, at: Column) -> Column:
        digit = F.get(digits, at).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.size(digits) - at) % 2 == 1, twice).otherwise(digit)

    return F.pmod(-F.aggregate(F.sequence(F.lit(0), F.size(digits) - 1), F.lit(0), add), F.lit(10))


def _is_card(value: Column) -> Column:
    def right(digits: Column) -> Column:
        return F.element_at(digits, -1).cast("int") == _check_digit(F.slice(digits, F.lit(1), F.size(digits) - 1))

    return F.when(F.rlike(value, F.lit(_CARD)), _let(_signs(F.regexp_replace(value, "[ -]", "")), right)).otherwise(False)


def _card(key: str) -> Callable[[Column], Column]:
    def change(signs: Column) -> Column:
        body = F.slice(signs, F.lit(1), F.size(signs) - 1)
        return _let(_permute_signs(key, "card", body),
                    lambda new: F.concat(new, F.array(_check_digit(new).cast("string"))))

    return change


def _cards(key: str, value: Column) -> Column:
    """Digits, or groups of them, with the card numbers among them replaced, and how many those are."""
    def end(done: Column) -> Column:
        """Replace the card number that ends here, if any. A sign after it keeps it out of the next one."""
        last = F.right(done, F.lit(_CARD_LENGTH))
        before = F.substr(done, F.lit(1), F.length(done) - F.length(last))
        return F.when(_is_card(last), F.concat(before, _in_place(last, _card(key)), F.lit("|"))).otherwise(done)

    groups = F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0))
    return F.aggregate(groups, F.lit(""), lambda done, group: _let(F.concat(done, group), end), lambda done: F.struct(
        F.replace(done, F.lit("|"), F.lit("")).alias("text"), (F.length(done) - F.length(value)).alias("n")))


def _ip(key: str, value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.struct(p.cast("int").alias("v"), F.lit(256).alias("m")))
    return F.array_join(F.transform(_permute(key, "ip", parts), lambda u: u["v"].cast("string")), ".")


def _date(key: str, value: Column, form: str) -> Column:
    """Another day between 1900 and 2099. What is no day of these years is no personal date, and gives null."""
    first, side = F.lit("1900-01-01").cast("date"), F.lit(_DATE_SIDE)

    def other(day: Column) -> Column:
        units = F.array(*[F.struct(part.cast("int").alias("v"), side.alias("m"))
                          for part in (F.floor(day / side), day % side)])
        moved = _let(_permute(key, "date", units), lambda u: F.get(u, F.lit(0))["v"] * side + F.get(u, F.lit(1))["v"])
        return F.when(day.between(0, _DATE_SIDE**2 - 1), F.date_format(F.date_add(first, moved), form))

    return _let(F.datediff(F.try_to_date(value, form), first), other)


def pseudonym(value: Column, key: str) -> Column:
    """What stands for one found value: its ``text``, and the number ``n`` of personal values replaced in it."""
    def whole(kind: str) -> Column:
        return F.rlike(value, F.lit(f"^{KINDS[kind]}$"))

    def signs(kind: str, part: Column, letters: int = 26) -> Column:
        return _in_place(part, lambda s: _permute_signs(key, kind, s, letters))

    def counted(new: Column) -> Column:
        return F.struct(F.coalesce(new, value).alias("text"), F.when(new.isNull(), 0).otherwise(1).alias("n"))

    name, country = F.substring_index(value, "@", 1), F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    other = (F.when(whole("email"), F.concat(signs("email", name), F.substr(value, F.length(name) + 1)))
             .when(whole("secret"), signs("secret", value, 6))
             .when(whole("phone"), F.concat(country, signs("phone", F.substr(value, F.length(country) + 1))))
             .when(whole("ip"), _ip(key, value))
             .when(whole("date"), reduce(
                 lambda other, f: F.when(F.contains(value, F.lit(f[0])), _date(key, value, f[1])).otherwise(other),
                 _DATE_FORMATS.items(), F.lit(None)))
             .when(whole("ssn"), signs("ssn", value)))
    return F.when(whole("card"), _cards(key, value)).otherwise(_let(other, counted))


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace the personal values of every text, and add the number of values replaced.

    ``key`` is the secret of the permutation: keep it out of the data, and use the same one wherever
    equal values should stay linked. A null text stays null, with a count of 0, and a text without
    such values is untouched. All other columns are kept, except one called ``count``.
    """
    column = F.col(f"`{text}`")
    found = F.regexp_extract_all(column, F.lit(PATTERN), F.lit(0))
    has = F.rlike(column, F.lit("[0-9@]")) & F.rlike(column, F.lit(PATTERN))

    def joined(new: Column) -> Column:
        pieces = F.zip_with(F.split(column, PATTERN), new, lambda before, v: F.concat(before, F.coalesce(v["text"], F.lit(""))))
        return F.struct(F.array_join(pieces, "").alias("text"), F.aggregate(new, F.lit(0), lambda n, v: n + v["n"]).alias("n"))

    made = F.when(has, _let(F.transform(found, lambda v: pseudonym(v, key)), joined)).otherwise(
        F.struct(column.alias("text"), F.lit(0).alias("n")))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, count)]
    return docs.select(*others, made.alias("__made")).select(
        *others, F.col("__made.text").alias(text), F.col("__made.n").alias(count))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "example key") -> DataFrame:
    """Every document with its personal values replaced."""
    return pseudonymize(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), key)
