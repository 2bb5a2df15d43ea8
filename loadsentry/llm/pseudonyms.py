"""Format-preserving pseudonyms for personal data in texts.

Card, account, social security and phone numbers, network addresses and dates
are first validated. Their value is then permuted by a keyed Feistel network within all values of the same
format: a card number stays a valid card number and a date a date, equal values
get equal pseudonyms in every document, and the holder of the key can turn them
back. Mail addresses and access keys, which have no numeric value, get keyed
one-way stand-ins of their own format.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.text import let

ROUNDS = 10
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w.-])\d{3}(?<dash>[.-])\d{3}\k<dash>\d{4}(?![\w-]|\.\d)")
CARD = r"(?<![\w.-])(?:\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}(?<bar>[ -])\d{6}\k<bar>\d{4,5}|\d{13,19})(?![\w-])"
SOCIAL_SECURITY = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNT = r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items()) + r")(?!\w)"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w.-])\d{2}(?<dot>[./])\d{2}\k<dot>\d{4}(?![\w-])"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<!\w)(?=[0-9a-f]*\d)(?=[0-9a-f]*[a-f])[0-9a-f]{40}(?!\w)"
ANY = "|".join((EMAIL, ACCESS_KEY, ACCOUNT, DATE, ADDRESS, SOCIAL_SECURITY, PHONE, CARD))
KINDS = ("email", "access_key", "account", "date", "address", "social_security", "phone", "card")
# 270 * 271 days from this one on, to the year 2100, are permuted among themselves.
FIRST_DAY, DAY_ROWS, DAY_COLUMNS = "1900-01-01", 270, 271
# So are the 210 * 211 of them that are the 13th of a month or later, which alone show that the month comes first.
LATE_ROWS, LATE_COLUMNS = 210, 211


def digest(secret: str, *parts: Column) -> Column:
    """Hexadecimal digest of ``parts`` under the key."""
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), F.sha2(F.concat_ws("\x1f", F.lit(secret), *parts), 256)), 256)


def feistel(left: Column, right: Column, n_left: Column, n_right: Column, secret: str, kind: str,
            inverse: bool = False) -> Column:
    """Permute the pairs (``left`` < ``n_left``, ``right`` < ``n_right``); returns a struct of ``a`` and ``b``.

    Each round adds a keyed function of one half to the other and swaps them.
    """
    def noise(i: Column, half: Column) -> Column:
        return F.conv(F.substring(digest(secret, F.lit(kind), n_left.cast("string"), n_right.cast("string"),
                                         i.cast("string"), half.cast("string")), 1, 14), 16, 10).cast("bigint")

    def forward(x: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, n_left).otherwise(n_right)
        return F.struct(x["b"].alias("a"), F.pmod(x["a"] + noise(i, x["b"]), size).alias("b"))

    def back(x: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, n_left).otherwise(n_right)
        return F.struct(F.pmod(x["b"] - noise(i, x["a"]), size).alias("a"), x["a"].alias("b"))

    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1)) if inverse else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(rounds, start, back if inverse else forward)


def permute_digits(digits: Column, secret: str, kind: str, inverse: bool) -> Column:
    """Another string of as many digits; strings of 2 to 30 digits are permuted one to one."""
    half = F.floor(F.length(digits) / 2).cast("int")
    size = lambda n: F.pow(F.lit(10), n).cast("bigint")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits))
    return let(feistel(left, right, size(half), size(F.length(digits) - half), secret, kind, inverse), lambda x: F.concat(
        F.lpad(x["a"].cast("string"), half, F.lit("0")),
        F.lpad(x["b"].cast("string"), F.length(digits) - half, F.lit("0"))))


def check_digit(digits: Column) -> Column:
    """The last digit that makes a card number of ``digits`` valid."""
    n = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: let(
        F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 0, 2).otherwise(1),
        lambda d: acc + F.when(d > 9, d - 9).otherwise(d)))
    return F.pmod(-total, F.lit(10)).cast("string")


def in_format(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, one by one, by those of ``digits``."""
    def at(i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(template, F.lit(1), i), r"\D", ""))
        char = F.substring(template, i, F.lit(1))
        return F.when(char.rlike(r"\d"), F.substring(digits, seen, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), at), "")


def other_date(value: Column, secret: str, inverse: bool) -> Column:
    """Another date in the same format; null if ``value`` is no date of the permuted range.

    Where the year comes last, the day comes first unless only the month can.
    """
    first = F.lit(FIRST_DAY).cast("date")
    iso = value.rlike(r"^\d{4}-")
    one, two, year, sign = F.substring(value, 1, 2), F.substring(value, 4, 2), F.substring(value, 7, 4), F.substring(value, 3, 1)
    days = lambda text: F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first)
    columns = F.lit(DAY_COLUMNS)

    def moved(day: Column) -> Column:
        return let(feistel(F.floor(day / columns), F.pmod(day, columns), F.lit(DAY_ROWS), columns, secret, "date", inverse),
                   lambda x: F.date_add(first, (x["a"] * columns + x["b"]).cast("int")))

    shown = lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(d, "dd"), sign, F.date_format(d, "MM"), sign, F.date_format(d, "yyyy")))
    usual = let(days(F.when(iso, value).otherwise(F.concat_ws("-", year, two, one))),
                lambda day: F.when(day.between(0, DAY_ROWS * DAY_COLUMNS - 1), let(moved(day), shown)))
    month = (year.cast("int") - int(FIRST_DAY[:4])) * 12 + one.cast("int") - 1
    month_first = let(days(F.concat_ws("-", year, one, two)) - 12 * (month + 1), lambda late: F.when(
        late.between(0, LATE_ROWS * LATE_COLUMNS - 1), let(late_date(late, secret, inverse), lambda d: F.concat(
            F.date_format(d, "MM"), sign, F.date_format(d, "dd"), sign, F.date_format(d, "yyyy")))))
    return F.when(iso | (two.cast("int") <= 12), usual).otherwise(month_first)


def late_date(late: Column, secret: str, inverse: bool) -> Column:
    """Another date from the 13th of a month on; ``late`` counts such dates from the first one."""
    first, columns = F.lit(FIRST_DAY).cast("date"), F.lit(LATE_COLUMNS)
    before = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month

    def date(n: Column) -> Column:
        # Months have 18.437 such dates on average, so the right month is this one or a neighbour.
        month = let(F.floor(n / 18.437).cast("int"), lambda m: F.when(before(m + 1) <= n, m + 1).when(before(m) <= n, m).otherwise(m - 1))
        return let(month, lambda m: F.date_add(F.add_months(first, m), (n - before(m) + 12).cast("int")))

    return let(feistel(F.floor(late / columns), F.pmod(late, columns), F.lit(LATE_ROWS), columns, secret, "date", inverse),
               lambda x: let(x["a"] * columns + x["b"], date))


def other_social_security(value: Column, secret: str, inverse: bool) -> Column:
    """Another social security number; null if ``value`` is of a range that is never given out."""
    area, group, serial = (F.substring(value, at, n).cast("bigint") for at, n in ((1, 3), (5, 2), (8, 4)))
    # Areas are 1 to 899 without 666, groups 1 to 99 and serial numbers 1 to 9999.
    moved = feistel(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999),
                    secret, "social_security", inverse)
    digits = lambda number, n: F.lpad(number.cast("string"), n, "0")
    shown = let(moved, lambda x: F.concat_ws("-", digits(x["a"] + F.when(x["a"] >= 665, 2).otherwise(1), 3),
                                             digits(F.floor(x["b"] / 9999) + 1, 2), digits(x["b"] % 9999 + 1, 4)))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), shown)


def account_check(country: Column, rest: Column) -> Column:
    """The two check digits of an account number; ``rest`` is what follows them."""
    whole = F.concat(rest, country, F.lit("00"))
    left = let(whole, lambda w: F.aggregate(F.sequence(F.lit(1), F.length(w)), F.lit(0), lambda acc, i: let(
        F.conv(F.substring(w, i, F.lit(1)), 36, 10).cast("int"), lambda v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)))
    return F.lpad((98 - left).cast("string"), 2, "0")


def other_account(value: Column, secret: str, inverse: bool) -> Column:
    """Another account number of the same country and with the same letters; null if the check digits are wrong."""
    country = F.substring(value, 1, 2)

    def other(rest: Column) -> Column:
        # Letters stay where they are; only the digits after the check digits are permuted.
        moved = permute_digits(F.regexp_replace(rest, r"\D", ""), secret, "account", inverse)
        digits = let(moved, lambda d: F.concat(account_check(country, in_format(rest, d)), d))
        return F.when((F.substring(value, 3, 2) == account_check(country, rest)) & rest.rlike(r"\d.*\d"),
                      let(digits, lambda d: in_format(value, d)))

    return let(F.regexp_replace(F.substring(value, F.lit(5), F.length(value)), " ", ""), other)


def other_address(value: Column, secret: str, inverse: bool) -> Column:
    """Another network address; null if a part is over 255."""
    part = lambda i: F.split(value, r"\.")[i].cast("bigint")
    half = F.lit(65_536)
    moved = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), half, half, secret, "address", inverse)
    shown = let(moved, lambda x: F.concat_ws(".", *[F.floor(x[h] / 256) if k == 0 else x[h] % 256
                                                    for h in ("a", "b") for k in (0, 1)]))
    return F.when(F.greatest(*[part(i) for i in range(4)]) < 256, shown)


def kind_of(value: Column) -> Column:
    """Which of :data:`KINDS` the format of a found value is."""
    digits = F.length(F.regexp_replace(value, r"\D", ""))
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^AKIA|^[0-9a-f]{40}$"), "access_key")
            .when(value.rlike(r"^[A-Z]{2}\d\d"), "account").when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), "social_security")
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$|^\d\d([./])\d\d\1\d{4}$"), "date").when(value.rlike(r"^\d+(\.\d+){3}$"), "address")
            .when(value.rlike(r"^[+(]") | (digits == 10), "phone").otherwise("card"))


def pseudonym(value: Column, secret: str, inverse: bool = False) -> Column:
    """What stands for ``value``, or null if it does not validate. Mail addresses and access keys cannot be turned back."""
    kind, digits = kind_of(value), F.regexp_replace(value, r"\D", "")
    size = F.length(digits)
    card_body = F.substring(digits, F.lit(1), size - 1)
    card = F.when(F.substring(digits, size, F.lit(1)) == check_digit(card_body), let(
        permute_digits(card_body, secret, "card", inverse), lambda d: in_format(value, F.concat(d, check_digit(d)))))
    # The country code, whatever precedes the last nine or ten digits, stays.
    own = F.when(size > 10, 10).otherwise(F.least(size, F.lit(9)))
    phone = F.when(size.between(8, 15), in_format(value, F.concat(
        F.substring(digits, F.lit(1), size - own),
        permute_digits(F.substring(digits, size - own + 1, own), secret, "phone", inverse))))
    stand_in = digest(secret, value)
    email = F.concat(F.lit("u"), F.substring(stand_in, 1, 12), F.lit("@d"), F.substring(
        digest(secret, F.substring_index(value, "@", -1)), 1, 8), F.lit("."), F.substring_index(value, ".", -1))
    access = F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(stand_in, 1, 16)))).otherwise(
        F.substring(stand_in, 1, 40))
    one_way = F.lit(None).cast("string")
    return (F.when(kind == "email", one_way if inverse else email).when(kind == "access_key", one_way if inverse else access)
            .when(kind == "date", other_date(value, secret, inverse))
            .when(kind == "account", other_account(value, secret, inverse))
            .when(kind == "social_security", other_social_security(value, secret, inverse))
            .when(kind == "address", other_address(value, secret, inverse))
            .when(kind == "phone", phone).otherwise(card))


def pseudonymize(docs: DataFrame, secret: str, text: str = "text", inverse: bool = False) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced, and ``n_replaced``.

    Values that do not validate, such as a number with a wrong check digit,
    stay as they are. Null text stays null and counts 0; all other columns are
    unchanged, but for one named ``n_replaced``, which is replaced. With
    ``inverse`` and the same key, numbers and dates are turned back.
    """
    t = F.col(text)
    found = F.when(t.rlike(r"[0-9@]"), F.regexp_extract_all(t, F.lit(ANY), F.lit(0)))
    docs = docs.drop("n_replaced").withColumn("_found", found)
    docs = docs.withColumn("_new", F.when(F.size("_found") > 0, F.transform(
        "_found", lambda v: pseudonym(v, secret, inverse))))
    kept = F.zip_with("_new", "_found", lambda new, old: F.coalesce(new, old))
    whole = F.array_join(F.zip_with(F.split(t, ANY), kept, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return docs.withColumn(text, F.when(F.size("_found") > 0, whole).otherwise(t)).withColumn(
        "n_replaced", F.coalesce(F.size(F.filter("_new", lambda v: v.isNotNull())), F.lit(0))).withColumn(
        "n_replaced", F.greatest("n_replaced", F.lit(0))).drop("_found", "_new")
