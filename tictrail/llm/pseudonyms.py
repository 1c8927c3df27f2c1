"""Pseudonyms for personal data that keep its format, so that equal values stay linked across documents."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting that holds the secret key of the permutations.
KEY_SETTING = "spark.tictrail.pseudonyms.key"
#: Least length of the hash that replaces the name in an e-mail address, so that different names stay apart.
NAME_LENGTH = 16
#: Rounds of the Feistel network; an even number leaves both halves in their places.
ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)"
#: Day, month and year, or month, day and year, with one kind of separator.
DAY = r"(?<![\w/.-])\d{1,2}([/.-])\d{1,2}\1\d{4}(?![\w/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Any grouping after a plus sign, and ten digits in a row that can begin an area code.
ABROAD = r"(?<![\w+])\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?!\d)"
UNPARTED = r"(?<![\w.,+-])[2-9]\d{9}(?![\w-]|[.,]\d)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+\d)(?=\d*+[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
PATTERN = "|".join([EMAIL, ADDRESS, DATE, DAY, SOCIAL, PHONE, ABROAD, UNPARTED, CARD, SECRET])

#: Days from 1700-01-01 to 2099-12-31, and the sizes of the two halves of a day's number.
FIRST_DAY, DAYS = "1700-01-01", (27, 5411)


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, tweak: Column) -> Column:
    """{x, y}: a keyed permutation of the pairs (left, right) below the given sizes."""
    start = F.struct(left.alias("x"), right.alias("y"), left_size.alias("nx"), right_size.alias("ny"))
    # 60 bits of a keyed hash.
    drawn = lambda i, y: F.conv(F.substring(F.sha2(F.concat_ws(":", tweak, i, y), 256), 1, 15), 16, 10).cast("long")
    step = lambda s, i: F.struct(
        s["y"].alias("x"),
        F.pmod(s["x"] + F.pmod(drawn(i, s["y"]), s["nx"]), s["nx"]).alias("y"),
        s["ny"].alias("nx"),
        s["nx"].alias("ny"),
    )
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step)


def _permuted(digits: Column, tweak: Column) -> Column:
    """A string of 2 to 18 digits, permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.round(F.pow(F.lit(10.0), n)).cast("long")
    number = lambda text: text.cast("long")
    pair = _feistel(
        number(F.substring(digits, F.lit(1), half)),
        number(F.substring(digits, half + 1, size - half)),
        power(half),
        power(size - half),
        F.concat(tweak, size.cast("string")),
    )
    joined = lambda p: F.concat(F.lpad(p["x"].cast("string"), half, "0"), F.lpad(p["y"].cast("string"), size - half, "0"))
    return F.transform(F.array(pair), joined)[0]


def _check_sum(digits: Column) -> Column:
    """The sum that a card number's last digit makes a multiple of ten."""
    one = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    twice = lambda i: F.when(i % 2 == 1, one(i)).otherwise(one(i) * 2 - F.when(one(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + twice(i))


def _refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order; everything between them stays."""
    between = F.split(value, "[0-9]", -1)
    return F.array_join(F.transform(between, lambda gap, i: F.concat(F.when(i > 0, F.substring(digits, i, F.lit(1))).otherwise(""), gap)), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PATTERN found; what turns out to be no personal data stays."""
    only = lambda p: value.rlike(f"^(?:{p})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    tweak = lambda kind: F.lit(f"{kind}:{key}:")
    hashed = lambda text, kind, least=0: F.substring(
        F.sha2(F.concat(tweak(kind), text), 256), F.lit(1), F.greatest(F.length(text), F.lit(least))
    )
    name = F.substring_index(value, "@", 1)
    email = F.concat(hashed(name, "email", NAME_LENGTH), F.substring(value, F.length(name) + 1, F.length(value)))
    octet = lambda i: F.element_at(F.split(value, r"\."), i).cast("long")
    address = _feistel(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), F.lit(65536).cast("long"), F.lit(65536).cast("long"), tweak("address"))
    dotted = F.transform(
        F.array(address), lambda p: F.concat_ws(".", *(f(p[h]).cast("string") for h in "xy" for f in (lambda v: F.floor(v / 256), lambda v: v % 256)))
    )[0]
    def moved(day: Column, kind: str, form: str) -> Column:
        """The day's pseudonym in the given form; null for no day or one out of range."""
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
        pair = _feistel(F.floor(number / DAYS[1]), number % DAYS[1], F.lit(DAYS[0]).cast("long"), F.lit(DAYS[1]).cast("long"), tweak(kind))
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["x"] * DAYS[1] + pair["y"]).cast("int")), form)
        return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), new)

    date = moved(F.try_to_date(value, "yyyy-MM-dd"), "date", "yyyy-MM-dd")
    # What can be read both ways counts as month first.
    slashed = F.translate(value, ".-", "//")
    forms = [(f, f.replace("MM", "M").replace("dd", "d")) for f in ("MM/dd/yyyy", "dd/MM/yyyy")]
    either = [
        F.when(F.length(value) == 10, moved(F.try_to_date(slashed, short), long, long)).otherwise(moved(F.try_to_date(slashed, short), short, short))
        for long, short in forms
    ]
    written = F.replace(F.coalesce(*either), F.lit("/"), F.regexp_extract(value, "[/.-]", 0))
    phone = F.concat(F.substring(digits, F.lit(1), size - 10), _permuted(F.substring(digits, size - 9, F.lit(10)), tweak("phone")))
    kept = F.greatest(size - 10, F.lit(2))
    abroad = F.concat(F.substring(digits, F.lit(1), kept), _permuted(F.substring(digits, kept + 1, size - kept), tweak("phone")))
    unparted = F.concat(F.substring(digits, F.lit(1), F.lit(1)), _permuted(F.substring(digits, F.lit(2), F.lit(9)), tweak("phone")))
    body = _permuted(F.substring(digits, F.lit(1), size - 1), tweak("card"))
    card = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(only(ADDRESS), F.when(F.greatest(*map(octet, range(1, 5))) < 256, dotted).otherwise(value))
        .when(only(DATE), F.coalesce(date, value))
        .when(only(DAY), F.coalesce(written, value))
        .when(only(SOCIAL), _refilled(value, _permuted(digits, tweak("social"))))
        .when(only(PHONE), _refilled(value, phone))
        .when(only(ABROAD), _refilled(value, abroad))
        .when(only(UNPARTED), unparted)
        .when(only(CARD), F.when(_check_sum(digits) % 10 == 0, _refilled(value, card)).otherwise(value))
        .otherwise(hashed(value, "secret"))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in place of personal data, and n_pseudonyms, the number of values replaced.

    Found are e-mail addresses, IPv4 addresses, dates from 1700 to 2099 (ISO, or
    day and month before a year of four digits), social security numbers,
    telephone numbers (North American ones, also as ten digits in a row, and all
    that begin with a plus sign), card numbers with a valid check
    digit, and hexadecimal secrets.  Numbers and dates are permuted with the
    key among the valid values of their format; the name in an e-mail address
    and secrets are replaced by a keyed hash as long as they are, for names of
    NAME_LENGTH characters at least.  The key must be kept secret: who has it can
    turn numbers and dates back.  An empty key is an error.  n_chars, if
    there is one, follows the text, as addresses can change their length.  Null
    texts stay null, and all other columns stay as they are.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    docs = docs.drop("n_pseudonyms")
    # The documents travel as one column, so that none of theirs can be mistaken for those used here.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    found = docs.select(F.struct("*").alias("_doc"), found.alias("_found"))
    changed = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    between = F.split("_doc.text", PATTERN, -1)
    text = F.array_join(F.zip_with(between, F.concat("_new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    differ = F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x)
    number = F.when(F.size("_found") > 0, F.size(differ)).otherwise(0).alias("n_pseudonyms")
    text = F.when(F.size("_found") > 0, text).otherwise(F.col("_doc.text"))
    own = {c: F.col("_doc").getField(c) for c in docs.columns} | {"text": text}
    if "n_chars" in own:
        size = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        own["n_chars"] = F.when(F.size("_found") > 0, size).otherwise(F.col("_doc.n_chars"))
    return changed.select(*(c.alias(name) for name, c in own.items()), number)


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    The key is the session's setting KEY_SETTING.  Without one, a random key is
    made for this call, so its pseudonyms match those of no other call.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymised(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
