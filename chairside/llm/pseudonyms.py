"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Payment card numbers (with an issuer's prefix and a valid check digit), telephone
numbers, IPv4 addresses and numeric dates are permuted within their format by a keyed
Feistel network: a card number stays a valid card number of the same length and
grouping, a date a date.  The permutation depends on the key and the format alone, so equal
values get equal pseudonyms in all documents, however they are punctuated, and no
two values share one.  E-mail addresses have no fixed number of values; their name
is replaced by a keyed digest.

All steps are DataFrame expressions: a text is cut at what looks like personal
data, the pieces in between stay untouched, and each find is validated before it
is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Days of the 400-year calendar cycle from 1800-01-01, as a product of the two halves.
DATE_HALVES = (189, 773)
EMAIL = r"[A-Za-z0-9._%+\p{L}-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: International numbers, those with an area code in brackets or before a dash, and those with a leading zero.
PHONE = (
    r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?<![0-9+])\+[1-9](?:[ ./-]?\(?[0-9]\)?){7,14}+(?![0-9])"
    r"|(?<![0-9])(?<![0-9][ ./-])(?:\([0-9]{3,5}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![ ./-]?[0-9])"
    r"|(?<![0-9])(?<![0-9][ ./-])0[1-9][0-9]{0,3}[ /-][0-9]{3,8}+(?:[ -][0-9]{2,4}+){0,2}+(?![ ./-]?[0-9])"
)
#: The country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = (
    r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9/])[0-9]{4}/[0-9]{2}/[0-9]{2}(?![0-9/])"
    r"|(?<![0-9])(?<![0-9][./-])[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.|-[0-9]{1,2}-)[0-9]{4}(?![0-9]|[./-][0-9])"
)
#: Unbroken numbers, groups of 4, 6 and 5 digits, and whole rows of groups of 4, up to other personal data.
CARD = (
    r"(?<![0-9])[2-6][0-9]{12,18}+(?![0-9])|(?<![0-9])3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5}(?![0-9])"
    rf"|(?<![0-9])[0-9]{{4}}(?:[ -](?!{EMAIL}|{ADDRESS}|{DATE})[0-9]{{4}}(?![0-9])){{3,}}+"
)
#: Issuer prefixes with the lengths that they use.
ISSUER = (
    r"^(?:4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}"
    r"|3(?:0[0-5]|[689][0-9])[0-9]{11}|35[0-9]{14}|6[0-9]{15,18})$"
)
PERSONAL = f"{EMAIL}|{DATE}|{PHONE}|{ADDRESS}|{CARD}"


def _keyed(key: str, *parts: Column) -> Column:
    """A whole number below 2**60 that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), *(p.cast("string") for p in parts)).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permute(key: str, kind: Column, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Permute the pairs of ``left`` below ``lefts`` and ``right`` below ``rights``."""
    def turn(pair: Column, k: Column) -> Column:
        return F.when(k % 2 == 0, F.struct(
            ((pair["left"] + _keyed(key, kind, k, pair["right"]) % lefts) % lefts).alias("left"), pair["right"].alias("right"),
        )).otherwise(F.struct(
            pair["left"].alias("left"), ((pair["right"] + _keyed(key, kind, k, pair["left"]) % rights) % rights).alias("right"),
        ))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = _permute(
        key, F.concat(F.lit(kind), size), F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size),
        power(half), power(size - half),
    )
    padded = lambda part, n: F.lpad(part.cast("string"), n, "0")
    return F.transform(F.array(pair), lambda p: F.concat(padded(p["left"], half), padded(p["right"], size - half)))[0]


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid (Luhn)."""
    def add(total: Column, digit: Column) -> Column:
        value = digit["value"].cast("int") * F.when(digit["place"] % 2 == 0, 2).otherwise(1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    digits = F.transform(F.split(F.reverse(payload), ""), lambda d, k: F.struct(d.alias("value"), k.alias("place")))
    return ((10 - F.aggregate(digits, F.lit(0), add) % 10) % 10).cast("string")


def _fill(found: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    def put(done: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), F.struct(
            F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"),
        )).otherwise(F.struct(F.concat(done["text"], sign).alias("text"), done["next"].alias("next")))

    return F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda d: d["text"])


def _named(text: Column, kind: str) -> Column:
    return F.struct(text.alias("text"), F.array(F.lit(kind)).alias("kind"))


def _cards(key: str, found: Column) -> Column:
    """Replace the valid card numbers in a find.

    Five groups of four digits may hold a card with another number before or after it.
    A longer row is a list of cards if all of it is, else a list of other numbers.
    """
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    payload = lambda c: F.substring(digits(c), F.lit(1), F.length(digits(c)) - 1)
    valid = lambda c: digits(c).rlike(ISSUER) & (_check_digit(payload(c)) == F.right(digits(c), F.lit(1)))
    cut = lambda n: F.array(F.substring(found, 1, n), F.substring(found, n + 1, 24))
    row = F.regexp_extract_all(found, F.lit("(?:[0-9]{4}[ -]?){1,4}"), F.lit(0))
    pieces = (
        F.when(F.length(found) <= 19, F.array(found))
        .when(F.length(found) == 24, F.when(valid(F.substring(found, 1, 19)), cut(19)).otherwise(cut(5)))
        .when(F.forall(row, valid), row).otherwise(F.array(found))
    )

    def replace(c: Column) -> Column:
        # The first three digits name the issuer and stay.
        known = F.substring(payload(c), 1, 3)
        card = F.transform(
            F.array(F.concat(known, _permute_digits(key, "card", F.substring(payload(c), F.lit(4), F.length(digits(c)))))),
            lambda d: F.concat(d, _check_digit(d)),
        )[0]
        return F.when(valid(c), F.struct(_fill(c, card).alias("text"), F.lit("card").alias("kind"))).otherwise(
            F.struct(c.alias("text"), F.lit(None).cast("string").alias("kind")),
        )

    return F.transform(F.array(F.transform(pieces, replace)), lambda done: F.struct(
        F.array_join(done["text"], "").alias("text"), F.array_compact(done["kind"]).alias("kind"),
    ))[0]


def _phone(key: str, found: Column) -> Column:
    """Another number with the same country code or leading zero; both forms of one number stay linked."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    start = F.when(found.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).when(digits.startswith("0"), "0").otherwise("")
    rest = F.substring(digits, F.length(start) + 1, F.length(digits))
    new = F.concat(start, _permute_digits(key, "phone", rest))
    return F.when(F.length(digits).between(8, 15) & (found.startswith("+") | (F.length(digits) >= 10)), _named(_fill(found, new), "phone"))


def _date(key: str, found: Column) -> Column:
    """Another day between 1800 and 2199 in the same notation.

    Where a date starts with two numbers, the first is the day, but between slashes the
    month if it can be.
    """
    parts, sign = F.split(found, "[./-]"), F.regexp_extract(found, "[./-]", 0)
    year_first = F.length(parts[0]) == 4
    month_first = (sign == "/") & (parts[0].cast("int") <= 12)
    order = F.when(year_first, F.array(*map(F.lit, (0, 1, 2)))).when(month_first, F.array(*map(F.lit, (2, 0, 1)))).otherwise(F.array(*map(F.lit, (2, 1, 0))))
    written = F.array_join(F.transform(order, lambda k: F.lpad(parts[k], F.greatest(F.length(parts[k]), F.lit(2)), "0")), "-")
    first, (lefts, rights) = F.lit("1800-01-01").cast("date"), DATE_HALVES
    day = F.datediff(written.try_cast("date"), first).cast("long")
    new = F.transform(
        F.array(_permute(key, F.lit("date"), F.floor(day / rights), day % rights, F.lit(lefts), F.lit(rights))),
        lambda p: F.date_add(first, (p["left"] * rights + p["right"]).cast("int")),
    )
    two = F.length(found) == 10
    short = lambda n: F.when(two, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))
    join = lambda a, b, c: F.concat(a, sign, b, sign, c)
    year = lambda d: F.year(d).cast("string")
    text = F.transform(new, lambda d: F.when(year_first, join(year(d), short(F.month(d)), short(F.day(d))))
        .when(month_first, join(short(F.month(d)), short(F.day(d)), year(d)))
        .otherwise(join(short(F.day(d)), short(F.month(d)), year(d))))[0]
    return F.when(day.between(0, lefts * rights - 1), _named(text, "date"))


def _pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of a find and its kind; what is no valid value stays, without a kind."""
    octets = F.transform(F.split(found, r"\."), lambda x: x.try_cast("long"))
    address = F.transform(
        F.array(_permute(key, F.lit("ip"), octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536))),
        lambda p: F.concat_ws(".", *(x.cast("string") for x in (
            F.shiftright(p["left"], 8), p["left"] % 256, F.shiftright(p["right"], 8), p["right"] % 256,
        ))),
    )[0]
    email = F.concat(F.translate(F.substring(F.sha2(F.concat(F.lit(f"{key}/email/"), F.lower(found)).cast("binary"), 256), 1, 16),
                                 "0123456789", "ghijklmnop"), F.lit("@mail.invalid"))
    return (
        F.when(found.contains("@"), _named(email, "email"))
        .when(found.rlike(f"^(?:{ADDRESS})$"), F.when(F.forall(octets, lambda x: x < 256), _named(address, "address")))
        .when(found.rlike(f"^(?:{DATE})$"), _date(key, found))
        .when(found.rlike(f"^(?:{PHONE})$"), _phone(key, found))
        .otherwise(_cards(key, found))
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``, and ``kinds``: what was replaced, in order of appearance.

    Whoever has the key can undo the permutations, so keep it apart from the
    result. It is part of the query plan.  A null text stays null.  A column
    already named ``kinds`` is replaced.
    """
    text = F.col("text")
    finds = F.regexp_extract_all(text, F.lit(f"({PERSONAL})"), F.lit(1))
    names = F.transform(finds, lambda x: F.coalesce(_pseudonym(key, x), F.struct(x.alias("text"), F.array().cast("array<string>").alias("kind"))))
    found = documents.withColumn("kinds", F.when(text.rlike("[0-9@]"), names))
    between = F.split(text, PERSONAL, -1)
    merged = F.array_join(F.zip_with(between, F.col("kinds.text"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return found.withColumn("text", F.when(F.size("kinds") > 0, merged).otherwise(text)).withColumn(
        "kinds", F.flatten(F.coalesce("kinds.kind", F.array().cast("array<array<string>>"))),
    )


def private_data(spark: SparkSession, source: str, key: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in it."""
    return pseudonymize(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"), key)
