"""Synthetic annotated sentences for bootstrapping a PII model when no annotated documents exist yet.

Every value is generated from a format template. Each kind comes with hard negatives, some of which can
only be distinguished by the preceding words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.columns import make_struct, with_struct_fields
from earmark.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    luhn_remainder,
)

# Character set for each template placeholder. A trailing "=" is a Luhn check digit.
PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "0123456789abcdef",
}
# Formats that are PII even without a context keyword.
DISTINCTIVE_FORMATS = {
    "email": (
        "????? [at] ?????? [dot] com",
        "???.????(at)?????.org",
        "??????## @ ????.net",
        "???? at ????? dot com",
    ),
    "ip": (
        "2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
        "2001:db8::~~~~",
    ),
    "card": (
        "37## ###### ####=",
        "34############=",
        "4###.####.####.###=",
        "4### #### #### ###=",
        "5##############=",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "+1 (%##) %##-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "NL## ^^^^ #### #### ##",
    ),
    "address": ("%## ^????? Street", "%# ^??? ^????? Road", "%### ^???? Ave"),
}
# Formats that are PII only after a context keyword.
AMBIGUOUS_FORMATS = {
    "email": ("?????? at ?????.com",),
    "card": ("4### #### #### ####", "################"),
    "phone": ("%##-####", "%#########", "%## %## ####", "0%##/#######"),
    "national_id": ("#########", "### ### ###"),
    "birth_date": ("19##-0%-1#", "0%/1#/19##", "1#.0%.19##", "%/%/##"),
}
# Amounts, dates, times, versions, ISBNs, codes and lists of numbers.
NON_PII_FORMATS = (
    "978-#-###-#####-#",
    "978##########",
    "% ### ###",
    "%#.###.###",
    "%.########",
    "20##-0%-1#",
    "20##-20##",
    "1#:%#:%#",
    "%.#.##",
    "1#.#.#####.###",
    "%##.%##.%##.%##",
    "%#######",
    "%###########",
    "%###################",
    "## ## ## ## ## ## ##",
    "####-######-##",
    "^^##^^^^####",
    "~~:~~:~~:~~:~~:~~",
    "~~~~#########~~~~~~~",
    "^^^^##^#^^##^^^#^^^^",
    "1##.%#.1##.%#",
    "(19##) ###-###",
)

_PREFIXES = (
    "",
    "Thanks. ",
    "As noted before, ",
    "See below.\n",
    "It is ",
    "We have ",
    "and then ",
)
_CONNECTORS = (" ", ": ", " is ", " no. ", " me on ")
_SUFFIXES = ("", ".", ", as agreed.", " for now", "\nRegards", " (new)")


def generate_example_documents(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``. The output is deterministic for a given seed."""

    def sample_element(options: Column, *salts: Column | str) -> Column:
        row_hash = F.xxhash64(F.lit(seed), "id", *map(F.lit, salts))
        return options[F.pmod(row_hash, F.size(options)).cast("int")]

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for entry in PLACEHOLDERS.items() for part in entry)
        )
        return F.coalesce(
            sample_element(F.split(alphabets[character], ""), position), character
        )

    def sample_string(options: tuple[str, ...] | list[str], salt: str) -> Column:
        return sample_element(F.split(F.lit("|".join(options)), r"\|"), salt)

    kind, template, keywords = (
        F.split_part(sample_string(_build_cases(), "case"), F.lit(";"), F.lit(part))
        for part in (1, 2, 3)
    )
    context = F.concat(
        sample_element(F.split(F.nullif(keywords, F.lit("")), ","), "cue"),
        sample_string(_CONNECTORS, "link"),
    )
    fields = make_struct(
        kind=kind,
        lead=F.concat_ws("", sample_string(_PREFIXES, "opening"), context),
        value=F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    text = F.concat(
        "lead",
        F.replace("value", F.lit("="), check_digit.cast("string")),
        sample_string(_SUFFIXES, "closing"),
    )
    span = make_struct(
        kind=F.col("kind"),
        start=F.length("lead"),
        end=F.length("lead") + F.length("value"),
    )
    spans = F.when(F.col("kind") != "", F.array(span)).otherwise(F.array())
    return with_struct_fields(spark.range(count), fields).select(
        text.alias("text"), spans.alias("spans")
    )


def _build_cases() -> list[str]:
    """Return each case as ``kind;template;keywords``, with an empty kind for negative examples."""
    cases = []
    for kind, templates in DISTINCTIVE_FORMATS.items():
        cases += [
            (kind, template, keywords)
            for template in templates
            for keywords in (CONTEXT_KEYWORDS[kind], ())
        ]
    for kind, templates in AMBIGUOUS_FORMATS.items():
        cases += [(kind, template, CONTEXT_KEYWORDS[kind]) for template in templates]
        cases += [
            ("", template, keywords)
            for template in templates
            for keywords in (NON_PII_KEYWORDS, ())
        ]
    cases += [
        ("", template, NON_PII_KEYWORDS)
        for kind in ("phone", "national_id")
        for template in DISTINCTIVE_FORMATS[kind]
    ]
    cases += [
        ("", template, keywords)
        for template in NON_PII_FORMATS
        for keywords in (NON_PII_KEYWORDS, ())
    ]
    return [
        f"{kind};{template};{','.join(keywords)}" for kind, template, keywords in cases
    ]
