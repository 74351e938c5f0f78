"""Synthetic labelled sentences for training a span model when no real data is available.

Template placeholders: ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a lowercase letter, ``^``
an uppercase letter, and ``*`` a letter or digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII unless the context marks them as something else, such as an order number.
_UNAMBIGUOUS_TEMPLATES = {
    "local_phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(0##) #### ####",
    ],
    "account": ["################", "#### #### #### ####", "####-####-####-####"],
    "national_id": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
        "^^## ^^^^ #### #### ##",
    ],
    "secret": ["AKIA^^#^^^#^^^^#^^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
    "address": ["## ^~~~~~ Street", "#### ^~~~ ^~~~~ Ave", "# ^~~~~~~ Road"],
    "ipv6": ["2001:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%", "2a0%:%%%%:%%::%%%%"],
    "masked_email": [
        "~~~.~~~~ [at] ~~~~ [dot] com",
        "~~~(at)~~~~(dot)org",
        "~~~~ at ~~~ dot net",
    ],
}
# Formats that are PII only when the preceding context marks them as such.
_AMBIGUOUS_TEMPLATES = {
    "local_phone": ["##########", "###-####", "0### ######", "0# ## ## ## ##"],
    "account": ["#########", "############", "#### ###### #####"],
    "birth_date": ["19##-0#-1#", "1#/0#/19##", "#.#.19##"],
    "secret": [
        "%" * 40,
        "%" * 32,
        "#^" * 20,
        "#" + "*" * 23,
        "^~~~~~##",
        "#" + "*" * 42 + "=",
    ],
}
# Negative examples: amounts, years, times, versions and non-personal identifiers.
_NON_PII_TEMPLATES = [
    "#.###.###",
    "## ### ###",
    "##.######",
    "19##-20##",
    "19## 19## 20## ##",
    "# # ## # ## # #",
    "1#:##:##",
    "~~~~::%%%",
    "~~~~~-~~~-20##-~~~~~~",
    "~~~/~~~~/v#/~~~~~",
]

_PII_PREFIXES = {
    "local_phone": ["Call me on ", "Phone: ", "tel. ", "Her mobile is ", "Fax "],
    "account": ["Account number ", "card: ", "Paid by Visa ", "Passport no. "],
    "national_id": ["SSN: ", "His social security number is "],
    "iban": ["IBAN ", "Pay into my account "],
    "birth_date": ["Born on ", "Date of birth: ", "DOB "],
    "secret": [
        'token = "',
        "API_KEY=",
        "password: ",
        "Authorization: Bearer ",
        '"secret": "',
    ],
    "address": ["She lives at ", "Deliver to "],
    "ipv6": ["Logged in from ", "client="],
    "masked_email": ["Write to ", "Contact: "],
}
_NEUTRAL_PREFIXES = [
    "",
    "and then ",
    "It was ",
    "see also ",
    "Note: ",
    "x | ",
    "en la ",
    "und der ",
]
_NON_PII_PREFIXES = [
    "Order ",
    "Invoice ",
    "tracking: ",
    "ISBN ",
    "commit ",
    "Serial ",
    "checksum = ",
]
_SUFFIXES = ["", ".", ", thanks", " and more", '" then', "\nNext", " is new."]
_UNITS = [" USD", " km", " bytes", " people"]


def generate_synthetic_examples(spark: SparkSession, per_case: int = 24) -> DataFrame:
    """Generate ``per_case`` rows of ``text`` and PII ``spans`` for each template and context."""
    cases = []
    for templates, is_unambiguous in (
        (_UNAMBIGUOUS_TEMPLATES, True),
        (_AMBIGUOUS_TEMPLATES, False),
    ):
        for kind, template in (
            (kind, template) for kind in templates for template in templates[kind]
        ):
            cases.append((template, _PII_PREFIXES[kind], _SUFFIXES, kind))
            cases.append(
                (template, _NEUTRAL_PREFIXES, _SUFFIXES, kind if is_unambiguous else "")
            )
            if not is_unambiguous or kind in ("local_phone", "account", "national_id"):
                cases.append((template, _NON_PII_PREFIXES, _SUFFIXES, ""))
                cases.append((template, _NEUTRAL_PREFIXES, _UNITS, ""))
    for prefixes in (_NEUTRAL_PREFIXES, _NON_PII_PREFIXES):
        cases += [
            (template, prefixes, _SUFFIXES + _UNITS, "")
            for template in _NON_PII_TEMPLATES
        ]

    lines = [
        "\t".join((template, "¦".join(a), "¦".join(b), kind))
        for template, a, b, kind in cases
    ]
    cases_df = spark.range(0, per_case, 1, 1).select(
        "id", F.explode(F.lit(lines)).alias("case")
    )
    template, prefixes, suffixes, kind = (
        F.split("case", "\t")[field] for field in range(4)
    )

    def sample(options: Column, salt: Column) -> Column:
        return options[
            F.pmod(F.xxhash64("id", "case", salt), F.size(options)).cast("int")
        ]

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabets = F.map_from_arrays(
            F.lit(list(_PLACEHOLDER_ALPHABETS)),
            F.lit(list(_PLACEHOLDER_ALPHABETS.values())),
        )
        return sample(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), index
        )

    prefix = sample(F.split(prefixes, "¦"), F.lit(-1))
    suffix = sample(F.split(suffixes, "¦"), F.lit(-2))
    value = F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
    start = F.length(prefix)
    end = F.length(prefix) + F.length(template)
    span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    return cases_df.select(
        F.concat(prefix, value, suffix).alias("text"),
        F.array_compact(F.array(F.when(kind != "", span))).alias("spans"),
    )
