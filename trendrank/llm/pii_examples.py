"""Synthetic training data for the PII model: annotated sentences generated from value and context templates.

Intended for teams without their own annotated data. All values are randomly generated, not taken from real people.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from trendrank.llm.pii_patterns import CONTEXT_CUES, NON_PII_CUES, STREET_WORDS, UNITS
from trendrank.llm.span_sql import literal

# Each placeholder in a template is replaced with a random character from its alphabet.
PLACEHOLDERS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.digits + "abcdef",
    "!": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# Values that are PII unless the context clearly says otherwise. A card's trailing ``?`` is its Luhn check digit.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.##@~~~~#.~~~~~~~.com",
        "~é~~ñ@~~~~.es",
        "~~~ [at] ~~~~~ [dot] org",
        "~~~~ at ~~~~ dot com",
    ),
    "ip": (
        "2001:db8:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37############?",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ### #######",
        "0# ## ## ## ##",
        "0###/#####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## ^^^^ #### #### #### ##",
    ),
    "address": tuple(
        f"{'#' * (1 + n % 4)} ^~~~~~ {word}"
        for n, word in enumerate(STREET_WORDS.split("|"))
    ),
    "secret": ("AKIA!!!!!!!#!!!!!!!!", "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}

# Values that are PII only when preceded by a context cue for their kind.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com",),
    "card": ("################", "#### #### #### ####"),
    "phone": ("##########", "### ####", "###-####", "### ### ###"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("1#/0#/19##", "2#.0#.19##", "19##-0#-1#", "#/#/200#"),
    "secret": (
        "a#" + "&" * 38,
        "B#" + "!" * 38,
        "#c" + "&" * 16,
        "~#" + "*" * 22,
        "^~~~~~~##",
        "#e" + "&" * 30,
    ),
}

# Hard negatives that match candidate patterns but are never PII: times, years, amounts, versions, titles and codes.
NON_PII_TEMPLATES = (
    *(
        "1#:2#:3#",
        "19##-20##",
        "19## (20##",
        "#.###.###",
        "## ### ###",
        "###.#####",
        "#.##.####.##",
        "# # # # #",
    ),
    *(
        "978-#-###-#####-#",
        "20## ^~~~~ ^~~~~~~",
        "## ^~~~ ^~~~~ ^~~",
        "~~~~~~~#",
        "~~~-##-~~~~",
        "^^##^^^^^^^^^^^^",
    ),
    *(
        "###.##.###.##",
        "##.###.#.###",
        "&&&&&&&a-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
        "~~~~/~~~~~/20##",
    ),
)

NEUTRAL_PREFIXES = (
    "",
    "~~~ ~~~~~ ",
    "^~~~ ~~, ~~~~~~ ",
    "~~~~.\n",
    "~~~~~ | ",
    "~~~~: ",
    "~~~~ = ",
)
NEUTRAL_SUFFIXES = ("", " ~~~~ ~~~", ". ^~~~~", ", ~~~", "\n^~~", " | ~~~~")
CUE_SEPARATORS = (" ", ": ", " is ", "=", ' = "', " number ")


def generate_annotated_examples(spark: SparkSession, per_case: int = 120) -> DataFrame:
    """Generate ``per_case`` rows of ``text, spans`` for each combination of value kind and context."""
    cases = _build_cases()
    cases_sql = ", ".join(
        f"struct({literal(kind)} AS kind, {_string_array_sql(prefixes)} AS leads, "
        f"{_string_array_sql(templates)} AS shapes, {_string_array_sql(suffixes)} AS tails)"
        for kind, prefixes, templates, suffixes in cases
    )
    case_rows = spark.range(per_case * len(cases)).selectExpr(
        "id", f"array({cases_sql})[int(id % {len(cases)})] AS drawn"
    )
    parts = case_rows.selectExpr(
        "drawn.kind",
        *(
            f"{_fill_template_sql(part)} AS {part}"
            for part in ("lead", "shape", "tail")
        ),
    )
    card_candidates_sql = (
        "transform(sequence(0, 9), digit -> replace(shape, '?', string(digit)))"
    )
    valid_card_sql = f"filter({card_candidates_sql}, card -> luhn_check(translate(card, ' -', '')))[0]"
    return parts.selectExpr(
        f"concat(lead, if(endswith(shape, '?'), {valid_card_sql}, shape), tail) AS text",
        """if(kind = '', array(), array(named_struct(
            'start', length(lead), 'end', length(lead) + length(shape), 'kind', kind))) AS spans""",
    )


def _build_cases() -> (
    list[tuple[str, tuple[str, ...], tuple[str, ...], tuple[str, ...]]]
):
    """Return ``(kind, prefixes, templates, suffixes)`` for each case. The kind is empty for non-PII cases."""
    non_pii_prefixes = (*_build_cue_prefixes(NON_PII_CUES), "~~~~ $", "~~~ € ")
    unit_suffixes = tuple(f" {unit} ~~~" for unit in UNITS.split("|"))
    cases = [
        ("", NEUTRAL_PREFIXES, NON_PII_TEMPLATES[offset::4], NEUTRAL_SUFFIXES)
        for offset in range(4)
    ]
    cases.append(
        ("", non_pii_prefixes, NON_PII_TEMPLATES, NEUTRAL_SUFFIXES + unit_suffixes)
    )
    for kind, templates in UNAMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, NEUTRAL_PREFIXES, templates, NEUTRAL_SUFFIXES),
            (
                kind,
                _build_cue_prefixes(CONTEXT_CUES[kind]),
                templates,
                NEUTRAL_SUFFIXES,
            ),
        ]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        cases.append(
            (kind, _build_cue_prefixes(CONTEXT_CUES[kind]), templates, NEUTRAL_SUFFIXES)
        )
        cases += [
            ("", NEUTRAL_PREFIXES, templates, NEUTRAL_SUFFIXES * 3 + unit_suffixes),
            ("", non_pii_prefixes, templates, NEUTRAL_SUFFIXES),
        ]
    return cases


def _build_cue_prefixes(cues: str) -> tuple[str, ...]:
    return tuple(
        f"~~~ {cue}{separator}"
        for cue in cues.split("|")
        for separator in CUE_SEPARATORS
    )


def _string_array_sql(strings: tuple[str, ...]) -> str:
    return f"split({literal(';'.join(strings))}, ';')"


def _fill_template_sql(part: str) -> str:
    """Return SQL that picks one of a case's templates for ``part`` at random and fills in its placeholders."""
    template_sql = (
        f"drawn.{part}s[int(pmod(xxhash64(id, '{part}'), size(drawn.{part}s)))]"
    )
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substring('{alphabet}', 1 + int(pmod(xxhash64(id, '{part}', i), {len(alphabet)})), 1)"
        for placeholder, alphabet in PLACEHOLDERS.items()
    )
    return f"array_join(transform(split({template_sql}, ''), (mark, i) -> CASE mark {when_clauses} ELSE mark END), '')"
