"""Personal data replaced by pseudonyms of the same format.

Numbers and dates are permuted by a keyed Feistel network within all values of
their format: a card number becomes another card number with a right check
digit, a date another date. Equal values get equal pseudonyms in every document,
different ones stay different, and only the key's owner can go back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm.expressions import let
from wagecast.sources.tables import read_table

# For tries only: whoever knows the key can undo the pseudonyms.
TRIAL_KEY = "trial key"
ROUNDS = 8

EMAIL = r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w.]*\d)"
ISO_DATE = r"(?<![\w-])(?:18|19|20|21)\d\d-\d\d-\d\d(?![\w-])"
# Day first, or month first where only that gives a date.
SLASHED_DATE = r"(?<![\w./])\d\d[./]\d\d[./](?:18|19|20|21)\d\d(?![\w/])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
FOREIGN_PHONE = r"(?<![\w+])\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\w)"
CARD = r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\w)"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
# The first that fits a place in a text is taken.
PERSONAL = "|".join((EMAIL, ISO_DATE, SLASHED_DATE, ADDRESS, SOCIAL_SECURITY, CARD, PHONE, FOREIGN_PHONE, SECRET))

# Dates from 1800 to 2199: a whole Gregorian cycle of 146,097 = 189 * 773 days.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 189, 773
# Permutations tried until a month has the day: one in 33 fails, so the last is never needed.
TRIES = 16


def permuted(number: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """Another number below ``high * low``, by a keyed permutation of them all.

    The number is split into a part below ``high`` and one below ``low``; in turn,
    each is shifted by a keyed digest of the other.
    """
    def shift(other: Column, turn: Column) -> Column:
        message = F.concat_ws("|", F.lit(key), F.lit(kind), high.cast("string"), low.cast("string"), turn.cast("string"),
                              other.cast("string"), F.lit(key))
        return F.conv(F.substr(F.sha2(message.cast("binary"), 256), F.lit(1), F.lit(15)), 16, 10).cast("long")

    def step(parts: Column, turn: Column) -> Column:
        a, b = parts["a"], parts["b"]
        return F.when(turn % 2 == 0, F.struct(((a + shift(b, turn) % high) % high).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + shift(a, turn) % low) % low).alias("b")))

    # Divided without a remainder: a double would round longer numbers.
    start = F.struct(((number - number % low) / low).cast("long").alias("a"), (number % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda p: p["a"] * low + p["b"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(plain: Column, key: str, kind: str) -> Column:
    """A digit string of the same length (18 at most), by a keyed permutation of all of that length."""
    length = F.length(plain)
    low = F.pow(F.lit(10), F.floor(length / 2)).cast("long")
    high = F.pow(F.lit(10), length - F.floor(length / 2)).cast("long")
    return F.lpad(permuted(plain.cast("long"), high, low, key, kind).cast("string"), length, "0")


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` followed by it valid by the Luhn rule."""
    doubled = F.transform(F.split(F.reverse(payload), "(?!$)"), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def permuted_card(plain: Column, key: str) -> Column:
    """Another number of the same length (16 at most), whose check digit is right or wrong as that of ``plain`` is."""
    payload, size = F.substr(plain, F.lit(1), F.length(plain) - 1), F.length(plain) - 1
    # What was added to the right digit is one of nine values, and permuted together with the rest.
    added = F.pmod(F.right(plain, F.lit(1)).cast("int") - check_digit(payload).cast("int"), F.lit(10))
    low = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    high = 9 * F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")

    def wrong(number: Column) -> Column:
        digits_before = F.lpad(((number - number % 9) / 9).cast("long").cast("string"), size, "0")
        return let(digits_before, lambda p: F.concat(p, ((check_digit(p).cast("int") + number % 9 + 1) % 10).cast("string")))

    return F.when(added == 0, let(permuted_digits(payload, key, "card"), lambda p: F.concat(p, check_digit(p)))).otherwise(
        let(permuted(payload.cast("long") * 9 + added - 1, high, low, key, "number"), wrong))


def filled(form: Column, new_digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``new_digits``."""
    return F.array_join(F.transform(F.split(form, "(?!$)"), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(new_digits, F.length(digits(F.substr(form, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def permuted_date(text: Column, form: str, key: str) -> Column:
    """Another date in the same format; NULL if ``text`` is no date of the calendar."""
    day = F.datediff(F.try_to_timestamp(text, F.lit(form)), F.lit(FIRST_DAY).cast("date")).cast("long")
    other = permuted(day, F.lit(DAYS_HIGH), F.lit(DAYS_LOW), key, "date")
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), other.cast("int")), form)


def permuted_month_first(text: Column, key: str) -> Column:
    """Another date written month/day/year whose day is above 12, as that of ``text``; NULL if that is no such date.

    Month (of 4,800) and day (of 19) are permuted until the month has that day.
    """
    marks = [F.substr(text, F.lit(at), F.lit(1)) for at in (3, 6)]
    part = lambda at, size: F.substr(text, F.lit(at), F.lit(size)).cast("long")
    start = ((part(7, 4) - 1800) * 12 + part(1, 2) - 1) * 19 + part(4, 2) - 13
    month = lambda n: ((n - n % 19) / 19).cast("int")
    year = lambda n: F.floor(month(n) / 12).cast("int") + 1800
    exists = lambda n: n % 19 + 13 <= F.day(F.last_day(F.make_date(year(n), month(n) % 12 + 1, F.lit(1))))
    other = lambda n: permuted(n, F.lit(4800), F.lit(19), key, "month first")
    written = lambda n: F.concat(F.lpad((month(n) % 12 + 1).cast("string"), 2, "0"), marks[0],
                                 F.lpad((n % 19 + 13).cast("string"), 2, "0"), marks[1], year(n).cast("string"))
    walked = lambda first: F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), first, lambda n, _: F.when(exists(n), n).otherwise(other(n)))
    valid = part(1, 2).between(1, 12) & part(4, 2).between(13, 31)
    return F.when(valid, let(start, lambda n: F.when(exists(n), let(let(other(n), walked), written))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; what only looks like a date stays as it is."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.split(value, r"\.")
    address = sum((F.get(octets, F.lit(i)).cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0))
    other = lambda n: F.concat_ws(".", *[F.shiftright(n, 8 * i).bitwiseAND(255).cast("string") for i in (3, 2, 1, 0)])
    digest = F.sha2(F.concat_ws("|", F.lit(key), value, F.lit(key)).cast("binary"), 256)
    # North American numbers have ten digits after the country code, which stays; of others the first two stay.
    foreign = F.startswith(value, F.lit("+")) & ~(F.startswith(value, F.lit("+1")) & (F.length(digits(value)) == 11))
    size = F.when(foreign, F.length(digits(value)) - 2).otherwise(10)
    phone = F.concat(F.substr(digits(value), F.lit(1), F.length(digits(value)) - size),
                     permuted_digits(F.right(digits(value), size), key, "phone"))
    found = (F.when(value.contains("@"), F.concat(F.lit("user."), F.substr(digest, F.lit(1), F.lit(12)), F.lit("@"),
                                                  F.substring_index(value, "@", -1)))
             .when(is_a(ISO_DATE), permuted_date(value, "yyyy-MM-dd", key))
             .when(is_a(SLASHED_DATE), F.coalesce(F.when(value.contains("."), permuted_date(value, "dd.MM.yyyy", key))
                                                  .otherwise(permuted_date(value, "dd/MM/yyyy", key)),
                                                  permuted_month_first(value, key)))
             .when(is_a(ADDRESS), let(permuted(address, F.lit(65536), F.lit(65536), key, "address"), other))
             .when(is_a(SOCIAL_SECURITY), let(permuted_digits(digits(value), key, "social security"), lambda d: filled(value, d)))
             .when(is_a(CARD), let(permuted_card(digits(value), key), lambda d: filled(value, d)))
             .when(is_a(f"{PHONE}|{FOREIGN_PHONE}"), let(phone, lambda d: filled(value, d)))
             .otherwise(let(F.substr(digest, F.lit(1), F.length(value)), lambda d: F.when(
                 F.lower(value) == value, d).otherwise(F.upper(d)))))
    return F.coalesce(found, value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of places changed.

    Emails, IPv4 addresses, dates, phone, social security and card numbers and
    hexadecimal secrets are found. Everything else in a text stays as it is; NULL
    and empty texts stay so, with nothing replaced. Rows are independent of each other.
    """
    # The rows travel as a whole, so that no column name of theirs clashes with those used here.
    whole = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    found = whole.withColumn("_found", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PERSONAL), F.lit(0)))
    named = found.withColumn("_names", F.transform("_found", lambda value: pseudonym(value, key)))
    rest = F.split("text", PERSONAL, -1)
    rebuilt = let(rest, lambda parts: F.array_join(F.transform(
        parts, lambda part, i: F.concat(part, F.coalesce(F.get("_names", i), F.lit("")))), ""))
    changed = F.size(F.filter(F.arrays_zip("_found", "_names"), lambda x: x["_found"] != x["_names"]))
    row = (F.col("_row").withField("text", F.when(F.size("_found") == 0, F.col("text")).otherwise(rebuilt))
           .withField("n_replaced", changed.cast("long")))
    return named.select(row.alias("_row")).select("_row.*")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pseudonymise(docs, TRIAL_KEY).select("doc_id", "text", "n_replaced")
