"""Personal data in texts: patterns propose spans, checksums confirm them, context rates them.

Built from Spark expressions alone, so the texts are scanned inside the JVM in one pass
without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import let
from tillcast.llm.spans import Pattern, apart_from, find_all


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` have a valid Luhn check digit."""

    def add(total: Column, pair: Column) -> Column:
        return total + pair

    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).otherwise(F.when(n > 4, 2 * n - 9).otherwise(2 * n))

    digits = F.array_remove(F.split(F.reverse(_digits(match)), ""), "")
    return F.aggregate(F.transform(digits, value), F.lit(0), add) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an account number leaves 1 when its rearranged digits are divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), step) == 1


def near(words: str, found: float, otherwise: float):
    """A score of ``found`` when one of ``words`` stands shortly before the match."""

    def score(match: Column, before: Column) -> Column:
        return F.when(before.rlike(f"(?i)\\b(?:{words})\\b"), found).otherwise(otherwise)

    return score


def _digit_count(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


# A number up to 255, leading zeros allowed.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# A run that matched nothing is not searched again from its inside: starts lie at the edge of a
# run or where the last match ended, which keeps very long runs linear.
BASE_PATTERNS = (
    Pattern(
        "email",
        "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
        score=near("e-?mail|mail|contact|write", 1.0, 0.9),
    ),
    Pattern(
        "ip",
        "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
        lambda m: m.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$"),
        near("ip|host|server|address", 1.0, 0.7),
    ),
    Pattern(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        lambda m: _digit_count(m, 12, 19) & passes_luhn(m),
        near("card|visa|credit|payment|pay", 1.0, 0.8),
    ),
    Pattern(
        "phone",
        "\\+[0-9][ ().0-9-]+[0-9]",
        lambda m: _digit_count(m, 9, 15),
        near("phone|tel|call|mobile|fax", 1.0, 0.8),
    ),
)

# Account numbers by length: the countries that use it.
_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT = "(?:" + "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in _COUNTRIES.items()) + ")(?![A-Za-z0-9])"

# Looser forms, kept only where a checksum or the words before them speak for personal data.
CONTEXT_PATTERNS = (
    Pattern("iban", f"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?<=(?={_ACCOUNT}).{{4}})", passes_mod97, near("iban|account|bank", 1.0, 0.9), _ACCOUNT),
    Pattern(
        "local_phone",
        "(?<![0-9+().-])\\(?[0-9]{2,5}+\\)?[ /-][0-9][0-9 -]{4,12}[0-9](?![0-9])",
        lambda m: _digit_count(m, 7, 12),
        near("phone|tel|telefon|call|mobile|fax", 0.8, 0.2),
    ),
)


def find_personal_data(
    documents: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    min_score: float = 0.5,
) -> DataFrame:
    """The ``keep`` columns with ``base`` and ``spans``: arrays of spans by start.

    ``base`` holds e-mail addresses, IP addresses, payment cards and international phone
    numbers; ``spans`` adds account numbers and local phone numbers that reach ``min_score`` and
    overlap no base span. Null and empty texts have none; repeated rows each give a row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = documents.select(*keep, whole.alias("_text"), find_all(whole, BASE_PATTERNS).alias("base"))
    rated = F.filter(find_all(F.col("_text"), CONTEXT_PATTERNS, len(BASE_PATTERNS)), lambda s: s["score"] >= min_score)
    extra = let(rated, lambda spans: apart_from(spans, F.col("base")))
    return base.select(*keep, "base", F.sort_array(F.concat("base", extra)).alias("spans"))
