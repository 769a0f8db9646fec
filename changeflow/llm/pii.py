"""Replace personal data by keyed pseudonyms of the same format, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of the digit groups in which card numbers are written.
CARD_GROUPS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 3, 3, 3), (6, 13)]
_CARD = "|".join("[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in CARD_GROUPS)
#: Three more digits, of a 19-digit card or a number of their own: the check digit tells.
_CARD_END = r"(?:(?<=\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})[ -]\d{3}(?!\d|[ ./()-]+\d))?"

#: Country codes by the number of digits that follow them; other countries have numbers of several lengths.
PHONE_DIGITS = {"8": "45|47|65|852", "9": "27|31|32|33|34|41|48|61|351|380|420", "10": "1|7|44|52|57|63|90|91|92",
                "10,11": "49|55|86"}
#: One more digit; a separator stands before two digits at least.
_DIGIT = r"(?:\)?(?:[ .-](?=\(?\d\d))?\(?\d)"
_PHONE = "|".join([
    *(rf"\+(?:{codes})[ .-]?(?:\(0\)[ .-]?)?\(?\d{_DIGIT}{{{','.join(str(int(n) - 1) for n in size.split(','))}}}(?!\d)"
      for size, codes in PHONE_DIGITS.items()),
    rf"\+\d{_DIGIT}{{9,14}}(?![./-]?\d)",
    r"(?:1[ .-])?(?:\([1-9]\d\d\)[ .-]?|[1-9]\d\d[ .-])\d{3}[ .-]?\d{4}(?!\d)",
    rf"(?=\(\d{{1,4}}\)|\d{{2,4}}[ .-])\(?0{_DIGIT}{{9,11}}(?![./-]?\d)",
    rf"(?=\(\d{{1,4}}\)|\d{{2,4}}[ .-])\(?\d{_DIGIT}{{9,10}}(?![./-]?\d)"])

#: Before the digits that tell a subscriber: the country code (no code begins with another), and zeros dialled inside the country.
COUNTRY_CODES = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
_PHONE_HEAD = rf"^(?:\+(?:{COUNTRY_CODES})|1(?=[ .-]))?[ .()-]*(?:0[ .()-]*)*"
VALID_PHONE, VALID_SSN = "^[1-9]", r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)"
#: Of the digits permuted, a tenth are no valid number, so as many steps in a row practically never fail.
MOST_STEPS = 20

#: What is looked for, in this order at each place.  Possessive quantifiers and
#: the look-behinds keep the search linear in texts without spaces.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d|[/.-]\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": rf"(?<![\d-])(?:\d{{13,19}}|(?:{_CARD})(?!\d){_CARD_END})(?!\d|-\d)",
    "phone": rf"(?<![\w+(])(?:{_PHONE})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

ROUNDS = 8
#: Dates from this day on, as many as the two halves 270 x 270 of the permutation cover.
FIRST_DAY, HALF_DAYS = "1900-01-01", 270
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.": "dd.MM.yyyy", r"^\d\d/": "MM/dd/yyyy"}


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, wherever the result needs it."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: str, *parts: Column) -> Column:
    """A number from 0 to 2^48 - 1 that depends on the key and on all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def _feistel(left: Column, right: Column, change) -> Column:
    """Run the rounds; ``change(half, other, round)`` must be invertible in ``half``."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("a"), right.alias("b")),
                       lambda s, i: F.struct(s["b"].alias("a"), change(s["a"], s["b"], i).alias("b")))


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """Permute the strings of one shape: digits stay digits and letters letters of their case."""
    def moved(character: Column, amount: Column) -> Column:
        code = F.ascii(character)
        ranges = [("[0-9]", 48, 10), ("[a-z]", 97, 26), ("[A-Z]", 65, 26)]
        out = character
        for form, first, size in ranges:
            out = F.when(character.rlike(f"^{form}$"), F.char(F.lit(first) + (code - first + amount) % size)).otherwise(out)
        return out

    def change(half: Column, other: Column, turn: Column) -> Column:
        return F.array_join(F.transform(F.split(half, ""), lambda c, i: moved(c, _keyed(key, F.lit(kind), turn, i, other))), "")

    middle = F.floor(F.length(text) / 2)
    end = _feistel(F.substring(text, F.lit(1), middle.cast("int")),
                   F.substring(text, middle.cast("int") + 1, F.length(text)), change)
    return _with(end, lambda e: F.concat(e["a"], e["b"]))


def _permuted_valid(digits: Column, key: str, kind: str, valid: str) -> Column:
    """Permute the valid digit strings of one length: go on from an invalid one to the next."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), permuted_text(digits, key, kind),
                       lambda d, _: F.when(d.rlike(valid), d).otherwise(permuted_text(d, key, kind)))


def _permuted_pair(left: Column, right: Column, size: int, key: str, kind: str) -> Column:
    """Permute pairs of numbers below ``size``."""
    return _feistel(left.cast("bigint"), right.cast("bigint"),
                    lambda half, other, turn: (half + _keyed(key, F.lit(kind), turn, other)) % size)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order."""
    end = F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("out"), digits.alias("rest")),
                      lambda s, c: F.when(c.rlike("^[0-9]$"), F.struct(
                          F.concat(s["out"], F.substring(s["rest"], 1, 1)).alias("out"),
                          F.substring(s["rest"], F.lit(2), F.length(s["rest"])).alias("rest")))
                      .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["rest"].alias("rest"))))
    return end["out"]


def _email(found: Column, key: str) -> Column:
    local = F.lower(F.substring_index(found, "@", 1))
    return F.concat(permuted_text(local, key, "email"), F.lit("@"), F.substring_index(found, "@", -1))


def _ip(found: Column, key: str) -> Column:
    octet = [F.split(found, r"\.")[i].cast("int") for i in range(4)]
    end = _permuted_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], 1 << 16, key, "ip")
    joined = _with(end, lambda e: F.concat_ws(".", *[
        p.cast("string") for half in (e["a"], e["b"]) for p in (F.shiftright(half, 8), half % 256)]))
    return F.when(F.greatest(*octet) < 256, joined)


def _date(found: Column, key: str) -> Column:
    out = F.lit(None).cast("string")
    for form, layout in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(found, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        end = _permuted_pair(F.floor(day / HALF_DAYS), day % HALF_DAYS, HALF_DAYS, key, "date")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _with(end, lambda e: (e["a"] * HALF_DAYS + e["b"]).cast("int")))
        out = F.when(found.rlike(form), F.when(day.between(0, HALF_DAYS ** 2 - 1), F.date_format(moved, layout))).otherwise(out)
    return out


def _card(found: Column, key: str) -> Column:
    """A card, or a card of 16 digits and another number after it, which stays."""
    first = F.regexp_extract(found, r"^(.{19})[ -]\d{3}$", 1)
    return F.coalesce(_whole_card(found, key), F.concat(_whole_card(first, key), F.substring(found, F.lit(20), F.lit(4))))


def _whole_card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    full = _with(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))),
                                          lambda n: F.call_function("luhn_check", n))[0])
    return F.when(F.call_function("luhn_check", digits), _refilled(found, full))


def _ssn(found: Column, key: str) -> Column:
    digits = _digits(found)
    return F.when(digits.rlike(VALID_SSN), _refilled(found, _permuted_valid(digits, key, "ssn", VALID_SSN)))


def _phone(found: Column, key: str) -> Column:
    head = F.regexp_extract(found, _PHONE_HEAD, 0)
    number = F.substring(found, F.length(head) + 1, F.length(found))
    return F.when(F.length(_digits(found)).between(10, 15),
                  F.concat(head, _refilled(number, _permuted_valid(_digits(number), key, "phone", VALID_PHONE))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; a match that turns out invalid stays as it is."""
    kinds = {"email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}
    out = F.lit(None).cast("string")
    for kind, change in reversed(kinds.items()):
        whole = found.rlike(f"^(?:{PATTERNS[kind]})$")
        # A number that is no card may still be a phone number.
        out = F.coalesce(F.when(whole, change(found, key)), out)
    return F.coalesce(out, found)


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in every text by pseudonyms; other columns stay.

    E-mail names, IPv4 addresses, dates, social security, payment card (with a
    right check digit) and phone numbers are permuted within their format by a
    Feistel network under ``key``.  Equal values get equal pseudonyms in all
    documents, whatever separators they are written with, and different values
    stay different.  E-mail domains, country codes, zeros before an area code
    and separators stay, so a phone number is linked with and without them.
    Null and empty texts stay as they are.
    """
    matches = "_" * (1 + max(map(len, df.columns)))  # longer than any name in use
    found = df.withColumn(matches, F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    changed = F.array_join(F.zip_with(
        F.split(text, ANY, -1), matches,
        lambda plain, match: F.concat(plain, F.coalesce(pseudonym(match, key), F.lit("")))), "")
    return found.withColumn(text, F.when(F.size(matches) > 0, changed).otherwise(F.col(text))).drop(matches)
