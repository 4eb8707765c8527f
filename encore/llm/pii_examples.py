"""Synthetic annotated sentences used as the PII model's default training data.

In a template string, # is a random digit, ? a lowercase letter, ^ an uppercase letter, % a hexadecimal digit and
* any letter or digit, while ! is the Luhn check digit of the preceding digits.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.expressions import nested_literal
from encore.llm.pii_candidates import extract_digits, luhn_remainder

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


class ExampleTemplate(NamedTuple):
    """Prefixes (``leads``) and value formats (``shapes``) to combine for a PII ``kind``, or for non-PII if None."""

    kind: str | None
    leads: tuple[str, ...]
    shapes: tuple[str, ...]


_NEUTRAL_PREFIXES = ("", "and ", "see ", "it was ", "??? ????? ")
_REFERENCE_PREFIXES = (
    "order ",
    "Order number: ",
    "invoice no. ",
    "SKU ",
    "serial ",
    "tracking code ",
    "ref ",
    "id=",
)
_STANDARD_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "+44 ## #### ####",
)
_AMBIGUOUS_PHONE_FORMATS = (
    "##########",
    "0## #######",
    "0# ## ## ## ##",
    "0#### ######",
    "### ### ####",
)
_CARD_FORMATS = (
    "4##############!",
    "4### #### #### ###!",
    "51##-####-####-###!",
    "37## ###### ####!",
    "34############!",
)
_HASH_FORMATS = ("%" * 18, "%" * 24, "%" * 32, "%" * 40, "%" * 64)
_API_KEY_FORMATS = (
    "AKIA" + "^" * 16,
    "AKIA^^#^^^#^^^^#^^^^",
    "ghp_" + "*" * 36,
    "sk-" + "*" * 32,
)
_SETTING_PREFIXES = ("Note: ", "name=", 'lang="', "color: ", "size = ", "https:")
_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    "pwd = '",
    'token = "',
    "api_key=",
    '"secret": "',
    "access token: ",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        (*_NEUTRAL_PREFIXES, "mail ", "write to "),
        ("????? [at] ?????? [dot] com", "???.????(at)?????.org"),
    ),
    ExampleTemplate(
        "email",
        (*_NEUTRAL_PREFIXES, "contact ", "email: "),
        ("?????## at ????? dot net", "???? at ???? dot co dot uk"),
    ),
    ExampleTemplate(
        "ip",
        (*_NEUTRAL_PREFIXES, "client ", "IP: "),
        ("2001:db8:%%%%:%%%:%%%%:%%%%:%%%:%%%%", "fe80::%%%%:%%%:%%%%:%%%%"),
    ),
    ExampleTemplate("card", (*_NEUTRAL_PREFIXES, "card ", "paid with "), _CARD_FORMATS),
    ExampleTemplate(
        "card",
        ("card number ", "Visa: ", "charge my card "),
        ("4###############", "5### #### #### ####"),
    ),
    ExampleTemplate(
        "phone", (*_NEUTRAL_PREFIXES, "call ", "Phone: "), _STANDARD_PHONE_FORMATS
    ),
    ExampleTemplate(
        "phone",
        ("call me on ", "Tel. ", "mobile: ", "fax ", "phone number is "),
        _AMBIGUOUS_PHONE_FORMATS,
    ),
    ExampleTemplate("ssn", (*_NEUTRAL_PREFIXES, "SSN "), ("###-##-####",)),
    ExampleTemplate(
        "ssn",
        ("SSN: ", "social security number ", "taxpayer no. "),
        ("#########", "### ## ####"),
    ),
    ExampleTemplate(
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN ", "transfer to "),
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
    ),
    ExampleTemplate("secret", (*_NEUTRAL_PREFIXES, "key "), _API_KEY_FORMATS),
    ExampleTemplate(
        "secret",
        _SECRET_PREFIXES,
        (*_HASH_FORMATS, "*" * 8, "*" * 20, "^?????##", "????????"),
    ),
    ExampleTemplate(
        "secret",
        ("Bearer ", "the API key is ", "auth token "),
        (*_HASH_FORMATS, "*" * 24, "*" * 40),
    ),
    ExampleTemplate(
        None,
        _REFERENCE_PREFIXES,
        (
            *_AMBIGUOUS_PHONE_FORMATS,
            "###-###-####",
            "###-##-####",
            "#########",
            "####-####-####",
        ),
    ),
    ExampleTemplate(
        None,
        _REFERENCE_PREFIXES,
        ("#" * 13, "4" + "#" * 15, "^^##^^^^########", "*" * 18),
    ),
    ExampleTemplate(
        None,
        _NEUTRAL_PREFIXES,
        (
            "######",
            "########",
            "#########",
            "1#########",
            "1############",
            "9" + "#" * 15,
        ),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "date: ", "on "),
        ("202#-0#-1#", "1#.0#.202#", "19##-20##", "201# 201# 202#", "1#:3#:0#"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "total ", "about "),
        ("## ### ###", "###.###.### €", "## ## ## ##", "####.####", "###-###"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "version ", "host "),
        ("1#.##.####", "1##.1##.##.##", "##.##.1##.1##"),
    ),
    ExampleTemplate(
        None, (*_NEUTRAL_PREFIXES, "ISBN "), ("978-#-##-######-#", "978##########")
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "commit ", "sha256: ", "checksum="),
        (*_HASH_FORMATS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    ExampleTemplate(
        None,
        _NEUTRAL_PREFIXES,
        (
            "^E^^A^^I^^O^^E^^",
            "^" * 20,
            "annual_report_20##_final",
            "????-????-?????-20##",
        ),
    ),
    ExampleTemplate(None, _SETTING_PREFIXES, ("???????", "^????????", "//?????.org")),
)

_OPENINGS = ("", "Hello, ", "As agreed. ", "????? ??? ???????? ", "Thanks!\n")
_CLOSINGS = ("", " today.", " and ????? ???.", ", if needed.", "\nRegards")


def generate_annotated_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with ground-truth ``spans`` (``kind``, ``start`` and ``end``)."""

    def random_index(size: Column, salt: Column) -> Column:
        return F.pmod(F.hash(F.lit(seed), "id", salt), size)

    def random_choice(choices: Column, salt: str) -> Column:
        return F.get(choices, random_index(F.size(choices), F.lit(salt)))

    def render(choices: Column, salt: str) -> Column:
        def render_char(symbol: Column, index: Column) -> Column:
            alphabet = F.coalesce(
                F.try_element_at(
                    nested_literal(_ALPHABETS, "map<string, string>"), symbol
                ),
                symbol,
            )
            return F.substring(
                alphabet,
                random_index(F.length(alphabet), F.struct(F.lit(salt), index)) + 1,
                1,
            )

        symbols = F.regexp_extract_all(random_choice(choices, salt), F.lit("(?s)."), 0)
        return F.array_join(F.transform(symbols, render_char), "")

    schema = "array<struct<kind: string, leads: array<string>, shapes: array<string>>>"
    templates = nested_literal(
        [template._asdict() for template in EXAMPLE_TEMPLATES], schema
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return (
        spark.range(count, numPartitions=4)
        .select("id", F.inline(F.array(random_choice(templates, "recipe"))))
        .withColumn(
            "lead",
            F.concat(
                render(F.lit(list(_OPENINGS)), "opening"),
                render(F.col("leads"), "lead"),
            ),
        )
        .withColumn("value", render(F.col("shapes"), "shape"))
        .withColumn("value", F.replace("value", F.lit("!"), check_digit.cast("string")))
        .select(
            F.concat("lead", "value", render(F.lit(list(_CLOSINGS)), "closing")).alias(
                "text"
            ),
            F.filter(F.array(span), lambda s: s.kind.isNotNull()).alias("spans"),
        )
    )
