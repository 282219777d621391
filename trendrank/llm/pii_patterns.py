"""Strict formats, high-recall candidate patterns and candidate features for PII detection.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows
on very long words.
"""

from trendrank.llm.span_sql import literal

DIGITS_SQL = "regexp_replace(span.value, '[^0-9]', '')"

# Formats treated as PII regardless of context, as (regex, SQL predicate that validates a match).
STRICT_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(span.value, '[.]'), part -> part RLIKE '^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$')",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length({DIGITS_SQL}) BETWEEN 14 AND 19 AND luhn_check({DIGITS_SQL})",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({DIGITS_SQL}) BETWEEN 10 AND 15"),
}

_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# High-recall patterns whose matches may overlap. The model filters out their many false positives.
CANDIDATE_PATTERNS = {
    "email": rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
    "card": r"(?<![\w.-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?!\w)",
    "phone": r"(?<![\w+])[(+]?[0-9][ ()./0-9-]{5,17}[0-9](?!\w|\.[0-9])",
    "national_id": r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    "birth_date": r"(?<![\w./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)",
    "address": r"(?<![\w.-])[0-9]{1,5}(?: [A-Z][a-z]{1,20}+){2,4}",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+",
}

# Every pattern above requires one of these, so texts without a match are skipped after a single scan.
PREFILTER_PATTERN = r"[0-9@]|:[A-Fa-f]|[\[( ]at[\]) ]"

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CONTEXT_CUES = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|login",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "tel|phone|call|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil",
    "national_id": "ssn|social security|tax id|passport|ausweis|passeport|pasaporte",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
    "address": "lives|address|ship to|resides|adresse|dirección",
    "secret": "password|passwd|pwd|secret|token|key|bearer|passwort|mot de passe|contraseña",
}

# Preceding keywords and trailing units that suggest a value is a non-personal identifier or a measurement.
NON_PII_CUES = "order|invoice|isbn|version|commit|checksum|sha|md5|serial|tracking|sku|model|total|published|updated"
UNITS = "%|€|usd|eur|km|kg|mb|bytes|views|people|units"

# Street name suffixes and provider-specific access key prefixes.
STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pos]_|sk[_-]|xox[bp]-"


def _preceded_by_cue_sql(cues: str) -> str:
    pattern = rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^.\n]{{0,20}}\z"
    return f"span.before RLIKE {literal(pattern)}"


def _count_chars_sql(characters: str) -> str:
    return f"length(regexp_replace(span.value, {literal(f'[^{characters}]+')}, ''))"


def _field_matches_sql(field: str, pattern: str) -> str:
    return f"span.{field} RLIKE {literal(pattern)}"


FORMAT_FEATURES = (
    *(f"span.kind = {literal(kind)}" for kind in CANDIDATE_PATTERNS),
    "length(span.value)",
    *map(_count_chars_sql, ("0-9", "A-Z", "a-z", " ", ".", "-", ":", "/", "@", r"(\[")),
    "length(regexp_extract(left(span.value, 20), '[0-9]+', 0))",
    "length(regexp_extract(right(span.value, 20), '[0-9]*$', 0))",
    f"span.kind = 'card' AND luhn_check({DIGITS_SQL})",
    _field_matches_sql("value", r"^\+"),
    _field_matches_sql("value", "^0"),
    _field_matches_sql("value", r"\bdot\b"),
    _field_matches_sql("value", f"^(?:{KEY_PREFIXES})"),
    _field_matches_sql("value", rf" (?:{STREET_WORDS})\b"),
)

CONTEXT_FEATURES = (
    f"CASE span.kind {' '.join(f'WHEN {literal(kind)} THEN {_preceded_by_cue_sql(cues)}' for kind, cues in CONTEXT_CUES.items())} END",
    _preceded_by_cue_sql(NON_PII_CUES),
    _field_matches_sql("before", r"""[:=] ?["']?\z"""),
    _field_matches_sql("before", r"[$€£#] ?\z"),
    _field_matches_sql("after", rf"(?i)^ (?:{UNITS})(?!\p{{L}})"),
    _field_matches_sql("after", "^@"),
)

FEATURES = (*FORMAT_FEATURES, *CONTEXT_FEATURES)
