"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Payment card numbers (with a valid check digit), telephone numbers, social security numbers, IPv4 addresses
and calendar dates are found by pattern, validated, and permuted within their own format by a Feistel
network: two halves take turns in adding a keyed hash of the other half. A permutation keeps different
values different and equal values equal, so documents stay linked without showing the value. E-mail
addresses have no fixed format to permute; a keyed digest at a reserved domain takes their place.

All steps are column expressions. Whoever has the key can undo the permutation: keep it as a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4  # each changes both halves
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
_DATE = r"(?<![\w./-])(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4})(?![\w/-]|\.\d)"
_SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
_PHONE = r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
#: What may hold a card number, then the numbers that may be one: all digits that stand together, and every
#: shorter run of whole groups. Cards are printed in groups of three or more digits.
_MANY_DIGITS = r"\d(?:[ -]?\d){12}"
_CARDS = (
    r"(?<![\w.+-])(?<!\d )(?=(\d(?:[ -]?\d){12,18})(?![\w-]| \d))",
    *(rf"(?<![\w.+-])(?=(\d(?:\d|(?<=\d{{3}})[ -](?=\d{{3}})\d){{{n - 1}}})(?![\w-]))" for n in range(19, 12, -1)),
)
_BEFORE_CARDS = "|".join((_EMAIL, _ADDRESS, _DATE, _SECURITY))
#: Dates from 1900 to 2099; their number is the product of two halves of unequal size.
_FIRST_DAY, _DAYS = "1900-01-01", (4297, 17)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, domain: str) -> Column:
    """Permute the pairs of ``left`` in [0, sizes[0]) and ``right`` in [0, sizes[1]), both of type long."""

    def keyed(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(domain), turn, half).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def both(pair: Column, turn: Column) -> Column:
        new_left = (pair["left"] + keyed(pair["right"], turn)) % sizes[0]
        new_right = (pair["right"] + keyed(new_left, -turn)) % sizes[1]
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, both)


def _power_of_ten(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), exponent).cast("long")


def _permuted(digits: Column, key: str, domain: str) -> Column:
    """Permute strings of two to thirty digits among those of their length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n)
    pair = feistel(left, right, (_power_of_ten(half), _power_of_ten(n - half)), key, domain)
    return F.concat(F.lpad(pair["left"].cast("string"), half, "0"), F.lpad(pair["right"].cast("string"), n - half, "0"))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and everything between them kept."""

    def put(done: Column, at: Column) -> Column:
        character = F.substring(value, at, F.lit(1))
        is_digit = character.between("0", "9")
        new = F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(character)
        return F.struct(
            F.concat(done["text"], new).alias("text"), (done["next"] + is_digit.cast("int")).alias("next")
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, put)["text"]


def _passes_luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _personal(text: Column) -> Column:
    """The pattern of all personal values in ``text``, in which only its valid card numbers count as such.

    Other digits that could be a card number by their count do not hide the values among them.
    """
    found = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(card), F.lit(1)) for card in _CARDS]))
    valid = F.array_distinct(F.filter(found, lambda value: _passes_luhn(F.regexp_replace(value, "[ -]", ""))))
    cards = F.concat(F.lit(r"|(?<![\w.+-])(?:"), F.array_join(valid, "|"), F.lit(r")(?![\w-])"))
    cards = F.when(text.rlike(_MANY_DIGITS) & (F.size(valid) > 0), cards).otherwise("")
    return F.concat(F.lit(_BEFORE_CARDS), cards, F.lit(f"|{_PHONE}"))


def _card(value: Column, digits: Column, key: str) -> Column:
    payload = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    endings = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(payload, last.cast("string")))
    return _with_digits(value, F.filter(endings, _passes_luhn)[0])


def _phone(value: Column, digits: Column, key: str) -> Column:
    """The country code stays."""
    country = F.length(digits) - 10
    return _with_digits(
        value,
        F.concat(
            F.substring(digits, F.lit(1), country), _permuted(F.substring(digits, country + 1, F.lit(10)), key, "phone")
        ),
    )


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long"))
    size = F.lit(65536).cast("long")
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (size, size), key, "address")
    new = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
    return F.concat_ws(".", *new)


def _date(value: Column, key: str) -> Column:
    """Year first, else day first, else month first. Null for what is no date of the covered years."""
    parts, separator = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)

    def moved(order: tuple[int, int, int]) -> Column:
        year, month, day = (parts[i] for i in order)
        known = F.try_to_timestamp(F.concat_ws("-", year, month, day), F.lit("yyyy-M-d")).cast("date")
        number = F.date_diff(known, F.lit(_FIRST_DAY).cast("date")).cast("long")
        pair = feistel(
            F.floor(number / _DAYS[1]), number % _DAYS[1], tuple(F.lit(n).cast("long") for n in _DAYS), key, "date"
        )
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), (pair["left"] * _DAYS[1] + pair["right"]).cast("int"))
        texts = dict(zip(order, (F.date_format(new, "yyyy"), F.date_format(new, "MM"), F.date_format(new, "dd"))))
        covered = number.between(0, _DAYS[0] * _DAYS[1] - 1)
        return F.when(covered, F.concat_ws("", texts[0], separator, texts[1], separator, texts[2]))

    year_first = F.length(parts[0]) == 4
    return F.when(year_first, moved((0, 1, 2))).otherwise(F.coalesce(moved((2, 1, 0)), moved((2, 0, 1))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail validation stay as they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    mail = F.concat(F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value)), 256), 1, 20), F.lit("@mail.invalid"))
    return (
        F.when(value.contains("@"), mail)
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^(?:{_DATE})$"), F.coalesce(_date(value, key), value))
        .when(value.rlike(f"^{_SECURITY}$"), _with_digits(value, _permuted(digits, key, "security")))
        .when(value.rlike(f"^{_PHONE}$"), _phone(value, digits, key))
        .when(_passes_luhn(digits), _card(value, digits, key))
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, *, column: str = "text", changed: str | None = None) -> DataFrame:
    """Replace the personal values in ``column`` and keep all other columns as they are.

    ``key`` decides the permutation. ``changed`` names an added column (long) with the number of values
    replaced; it takes the place of a column of that name. Null stays null, and texts without such values
    stay as they are. Repeated rows get the same result. Every row is handled on its own, without a shuffle.
    """
    columns = docs.columns
    gaps, values, new = "_gaps_of_text", "_values_of_text", "_new_values_of_text"
    pattern = "_pattern_of_text"
    has_any = F.col(column).rlike("[0-9@]")
    split = docs.withColumn(pattern, F.when(has_any, _personal(F.col(column)))).withColumns(
        {
            values: F.when(has_any, F.regexp_extract_all(column, F.col(pattern), F.lit(0))).otherwise(F.array()),
            gaps: F.when(has_any, F.split(column, F.col(pattern))).otherwise(F.array(F.col(column))),
        }
    ).withColumn(new, F.transform(values, lambda value: pseudonym(value, key)))
    tail = F.transform(new, lambda value, i: F.concat(value, F.col(gaps)[i + 1]))
    result = {column: F.concat(F.col(gaps)[0], F.array_join(tail, ""))}
    if changed:
        pairs = F.zip_with(values, new, lambda old, other: (old != other).cast("int"))
        result[changed] = F.aggregate(pairs, F.lit(0).cast("long"), lambda total, one: total + one)
    added = [changed] if changed and changed not in columns else []
    return split.withColumns(result).select(*[F.col(f"`{c}`") for c in columns + added])
