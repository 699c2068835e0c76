"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that are valid for their kind are replaced by others of the
same form with a keyed Feistel permutation, so equal values stay equal across
documents and different ones stay different.  Mail names and access keys are
permuted in the same way, letter for letter.  All of it is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
HEX, DIGITS, LOWER, UPPER = "0123456789abcdef", "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Days from 1900-01-01 that count as dates: 200 times 365.
YEARS, DAYS = 200, 365

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What may be personal data, in the order in which it is tried.  Only what has a bounded length is repeated as a group.
FORMS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:token|password|passwd|secret|api[_-]?key)\b[ ]?[=:][ ]?\"?)[A-Za-z0-9]{8,}+|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9/-])",
    "address": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[.-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?![0-9])",
    "person": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}
PATTERN = "|".join(FORMS.values())
#: Column that holds the key meanwhile.
SECRET = "key of the pseudonyms"
#: Numbers with a checksum: the longest that may start at each place where one can, and what such a start looks like.
CHECKED = {
    "account": (rf"(?=({FORMS['account']}))", r"\b(?=[A-Z]{2}[0-9]{2})", r"\b"),
    "card": (rf"(?=({FORMS['card']}))", r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})", r"(?![0-9])"),
}


def _number(digest: Column, at: Column | int, width: int) -> Column:
    """A number from ``width`` hexadecimal digits of a digest."""
    return F.conv(F.substring(digest, at, width) if isinstance(at, int) else digest.substr(at, F.lit(width)), 16, 10).cast("long")


def _shift(half: Column, other: Column, turn: Column, key: Column, sign: int, alphabets: tuple[str, ...]) -> Column:
    """Move each character of ``half`` within its alphabet by amounts drawn from ``other``."""
    digest = F.sha2(F.concat_ws("|", key, turn.cast("string"), F.length(half).cast("string"), other), 512)

    def moved(char: Column, i: Column) -> Column:
        by = _number(digest, i % 32 * 4 + 1, 4)
        result = char
        for letters in alphabets:
            at = F.instr(F.lit(letters), char) - 1
            to = F.pmod(at + sign * by, F.lit(len(letters))).cast("int") + 1
            result = F.when((at >= 0) & (char != ""), F.lit(letters).substr(to, F.lit(1))).otherwise(result)
        return result

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def permute(value: Column, key: Column, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER), back: bool = False) -> Column:
    """A keyed permutation of the strings that have this length and these kinds of character at these places.

    ``back`` undoes it.  Characters outside the alphabets stay.
    """
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), middle).alias("a"), value.substr(middle + 1, F.length(value)).alias("b"))
    sign, turns = (-1, F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1))) if back else (1, F.sequence(F.lit(1), F.lit(ROUNDS)))

    def turn(halves: Column, r: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.struct(
            F.when(r % 2 == 0, _shift(a, b, r, key, sign, alphabets)).otherwise(a).alias("a"),
            F.when(r % 2 == 1, _shift(b, a, r, key, sign, alphabets)).otherwise(b).alias("b"),
        )

    return F.aggregate(F.array(start), F.lit(""), lambda _, s: F.aggregate(turns, s, turn, lambda h: F.concat(h["a"], h["b"])))


def permute_day(day: Column, key: Column, back: bool = False) -> Column:
    """A keyed permutation of the day numbers below YEARS * DAYS."""
    start = F.struct(F.floor(day / DAYS).cast("long").alias("a"), (day % DAYS).cast("long").alias("b"))
    sign, turns = (-1, F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1))) if back else (1, F.sequence(F.lit(1), F.lit(ROUNDS)))
    drawn = lambda other, r: _number(F.sha2(F.concat_ws("|", key, r.cast("string"), other.cast("string")), 256), 1, 12)

    def turn(halves: Column, r: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.struct(
            F.when(r % 2 == 0, F.pmod(a + sign * drawn(b, r), F.lit(YEARS))).otherwise(a).cast("long").alias("a"),
            F.when(r % 2 == 1, F.pmod(b + sign * drawn(a, r), F.lit(DAYS))).otherwise(b).cast("long").alias("b"),
        )

    return F.aggregate(turns, start, turn, lambda h: h["a"] * DAYS + h["b"])


def _luhn(digits: Column) -> Column:
    """Sum of the digits for the check of card numbers; valid ones give a multiple of 10."""
    chars = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(chars, lambda c, i: F.when(i % 2 == 1, double(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn by ``digits``."""
    gaps = F.split(form, "[0-9]", -1)
    return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, digits.substr((i + 1).cast("int"), F.lit(1)))), "")


def _account_rest(value: Column) -> Column:
    """An account number's remainder by 97, which is 1 for valid ones."""
    plain = F.regexp_replace(value, " ", "")
    chars = F.filter(F.split(F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4)), ""), lambda c: c != "")
    digit = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(chars, F.lit(0), lambda r, c: (r * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97)


def _valid_numbers(text: Column, kind: str) -> Column:
    """A pattern of the valid card or account numbers in ``text``; null if there are none.

    Other numbers or words may follow a number and look like a part of it, so
    all its beginnings that end at a gap are tried.  Numbers written without
    gaps go first, then the longest.
    """
    longest, start, end = CHECKED[kind]

    def valid(value: Column) -> Column:
        right = _account_rest(value) == 1 if kind == "account" else _luhn(F.regexp_replace(value, "[^0-9]", "")) % 10 == 0
        return F.when(value.rlike(f"^(?:{FORMS[kind]})$"), right).otherwise(False)

    def beginnings(value: Column) -> Column:
        groups = F.split(value, "(?=[ -])")
        return F.filter(F.transform(F.sequence(F.lit(1), F.size(groups)), lambda n: F.array_join(F.slice(groups, 1, n), "")), valid)

    found = F.array_distinct(F.flatten(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(longest), F.lit(1))), beginnings)))
    ranked = F.array_sort(F.transform(found, lambda v: F.struct(v.rlike("[ -]").alias("gaps"), (-F.length(v)).alias("size"), v.alias("value"))))
    any_of = F.nullif(F.array_join(F.transform(ranked, lambda r: r["value"]), "|"), F.lit(""))
    return F.concat(F.lit(f"{start}(?:"), any_of, F.lit(f"){end}"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match of PATTERN, or the match itself if it is not valid for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    whole = lambda kind: value.rlike(f"^(?:{FORMS[kind]})$")
    # Mail: the name changes, the domain stays.
    name = F.substring_index(value, "@", 1)
    mail = F.concat(permute(name, F.concat(key, F.lit("mail"))), value.substr(F.length(name) + 1, F.length(value)))
    # Keys: what follows the label.
    label = F.regexp_extract(value, r"^(?:AKIA|ASIA|.*[=:][ ]?\"?)", 0)
    rest = value.substr(F.length(label) + 1, F.length(value))
    secret = F.concat(label, F.when(rest.rlike("^[0-9a-f]+$"), permute(rest, F.concat(key, F.lit("secret")), (HEX,))).otherwise(permute(rest, F.concat(key, F.lit("secret")))))
    # Bank accounts: the country stays and the two check digits are worked out anew.
    inner = permute(F.regexp_replace(value.substr(F.lit(5), F.length(value)), " ", ""), F.concat(key, F.lit("account")))
    check = F.lpad((98 - _account_rest(F.concat(value.substr(1, 2), F.lit("00"), inner))).cast("string"), 2, "0")
    account_chars = F.concat(value.substr(1, 2), check, inner)
    gaps = F.split(value, "[0-9A-Z]", -1)
    account = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, account_chars.substr((i + 1).cast("int"), F.lit(1)))), "")
    # Dates: any other day within the range, written in the same way.
    date = F.lit(None).cast("string")
    for separator, form in (("-", "yyyy-MM-dd"), ("/", "dd/MM/yyyy"), (".", "dd.MM.yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date"))
        moved = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), permute_day(day, F.concat(key, F.lit("date"))).cast("int")), form)
        date = F.when(value.contains(separator) & (day >= 0) & (day < YEARS * DAYS), moved).otherwise(date)
    # Network addresses: as eight hexadecimal digits.
    octets = F.transform(F.split(value, r"\."), lambda o: F.lpad(F.lower(F.hex(o.cast("long"))), 2, "0"))
    moved = permute(F.array_join(octets, ""), F.concat(key, F.lit("address")), (HEX,))
    address = F.concat_ws(".", *[F.conv(moved.substr(2 * i + 1, 2), 16, 10) for i in range(4)])
    # Telephone numbers: the country's prefix stays.
    prefix = F.regexp_extract(value, r"^(?:\+[0-9]{1,3}(?=[ .(-])|\+[0-9])?", 0)
    local = value.substr(F.length(prefix) + 1, F.length(value))
    phone = F.concat(prefix, _refill(local, permute(F.regexp_replace(local, "[^0-9]", ""), F.concat(key, F.lit("phone")))))
    person = _refill(value, permute(digits, F.concat(key, F.lit("person"))))
    # Cards: the first digit stays and the last is worked out anew.
    body = F.concat(digits.substr(1, 1), permute(digits.substr(F.lit(2), F.length(digits) - 2), F.concat(key, F.lit("card"))))
    card = _refill(value, F.concat(body, F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))
    found = (
        F.when(whole("mail"), mail)
        .when(whole("secret"), secret)
        .when(whole("account") & (_account_rest(value) == 1), account)
        .when(whole("date"), date)
        .when(whole("address"), address)
        .when(whole("card") & (_luhn(digits) % 10 == 0), card)
        .when(whole("phone"), phone)
        .when(whole("person"), person)
    )
    return F.coalesce(found, value)


def _replace(text: Column, pattern: Column, key: Column) -> Column:
    """``text`` with all matches of ``pattern`` replaced by their pseudonyms."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: pseudonym(m, key))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; other columns, order of words and lengths stay.

    Null and empty texts stay as they are, and so do numbers that are not
    valid for their kind.  Equal values give equal pseudonyms under one ``key``,
    which must be kept secret.  Plans and event logs don't show it.
    """
    text = F.col("text")
    secret = F.col(SECRET)
    keyed = docs.withColumn(SECRET, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    forms = list(FORMS)
    fixed = lambda kinds: F.lit("|".join(FORMS[k] for k in kinds))

    def replaced(line: Column) -> Column:
        at = forms.index("account")
        pattern = F.concat_ws("|", fixed(forms[:at]), _valid_numbers(line, "account"), fixed(forms[at + 1 : -1]), _valid_numbers(line, "card"))
        # As an element of an array, the pattern is worked out once for both uses.
        return F.transform(F.array(pattern), lambda p: _replace(line, p, secret))[0]

    # No form goes beyond a line, and a line's valid numbers are few.
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.when(line.rlike(PATTERN), replaced(line)).otherwise(line))
    return keyed.withColumn("text", F.when(text.rlike("[0-9@]|(?i:token|passw|secret|key)") & text.rlike(PATTERN), F.array_join(lines, "\n")).otherwise(text)).drop(SECRET)
