"""Candidate span extraction and labelers, which vote 1 (PII), -1 (not PII) or 0 (abstain).

Patterns use possessive quantifiers and start only at the boundary of a character run, so very long
words or numbers are matched in linear time without growing the stack.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from playledger.llm.columns import let
from playledger.llm.pii.spans import find_matches

# Formats that are always PII if they pass validation, in order of precedence.
FORMAT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Gazetteers: street types, common given names, institution and place terms, API key prefixes.
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima François Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel
    Maria María Marie Mark Mary Michael Miguel Mohammed Monika Nicolas Olivia Patricia Paul Pedro
    Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William
""".split()
_PUBLIC_NAMES = """
    Academy Agency Apache Association Bank City Club College Commons Company Corporation Council
    County Creative Foundation General Hotel Inc Institute Kingdom Lake Library Licence License Ltd
    Museum National New North Park Public Reserved River School Software South States United
    University
""".split()
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|eyJ"

# Context keywords that indicate whether the following span is PII.
_CONTEXT_KEYWORDS = {
    "name": "mr|mrs|ms|miss|dr|prof|dear|herr|frau|monsieur|madame|mme|señor|señora|name|name is"
    "|signed|regards|sincerely",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|passwort|contraseña|mot de passe",
    "address": "address|address is|lives? at|ship to|located at|adresse|dirección",
    "email": "e-?mail|contact|write to|mailto",
    "ip": "ip|ip address|host|client|logged in from",
}
_NUMBER_KEYWORDS = (
    "call|phone|tel|telephone|mobile|fax|telefon|téléphone|teléfono|card|visa|mastercard|account"
    "|iban|ssn|social security|passport|konto|karte|compte|carte|cuenta|tarjeta"
)
_NON_PII_KEYWORDS = (
    "version|release|build|commit|checksum|sha[0-9-]*|md5|isbn|issn|doi|order|invoice|serial"
    "|section|page|population|licensed under"
)
_UNITS = "km|kg|miles|metres|meters|bytes|people|views|dollars|euros|usd|eur"

# Looser patterns, whose matches are classified as PII based on the labelers' votes.
_CANDIDATE_PATTERNS = {
    "address": rf"[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREETS})\b",
    "number": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])|[0-9](?:[ -]?[0-9]){6,}+(?!\w)"
    r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    "secret": r"(?=[\w-]{12})(?=[A-Za-z_-]*+[0-9]|AKIA|ASIA)[\w-]++(?![@.]\w)",
    "name": r"(?!(?:Mrs?|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Madame|Monsieur|Señora?) )"
    r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
}
_ANY_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\w-])(?=[\p{{Lu}}0-9(]|[\w-]{{12}})(?:{'|'.join(_CANDIDATE_PATTERNS.values())})"

KINDS = (*FORMAT_PATTERNS, *_CANDIDATE_PATTERNS)


def candidates(text: Column) -> Column:
    """Return all candidate pattern matches and validated format matches, tagged with `kind`.

    Substrings of a match that fails validation are not retried.
    """

    def find_format_matches(kind: str) -> Column:
        # Skip the two most expensive regexes when a required character is absent, as it usually is.
        required_char = {"email": "@", "phone": "+"}.get(kind, "")
        matches = find_matches(
            when(text.contains(required_char), text).otherwise(""),
            FORMAT_PATTERNS[kind],
        )
        valid = F.filter(
            matches, lambda match: _passes_validation(kind, match["value"])
        )
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    def with_kind(match: Column) -> Column:
        kinds = (
            when(match["value"].rlike(f"^(?:{p})$"), kind)
            for kind, p in _CANDIDATE_PATTERNS.items()
        )
        return match.withField("kind", coalesce(*kinds))

    return concat(
        *map(find_format_matches, FORMAT_PATTERNS),
        transform(find_matches(text, _ANY_CANDIDATE_PATTERN), with_kind),
    )


def is_certain(span: Column) -> Column:
    """Return whether the span's kind is one of the validated `FORMAT_PATTERNS`."""
    return span["kind"].isin(*FORMAT_PATTERNS)


def _passes_validation(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return length(digits).between(10, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        return let(
            digit.cast("int") * (1 + idx % 2), lambda n: when(n > 9, n - 9).otherwise(n)
        )

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    checks = (
        when(span["kind"] == kind, span[field].rlike(p)) for kind, p in patterns.items()
    )
    return coalesce(*checks, lit(False))


def _build_context_pattern(keywords: str, max_gap_words: int = 0) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W+\p{{L}}+){{0,{max_gap_words}}}[\s\p{{Punct}}]{{1,6}}$"


def _label_strict_format(span: Column) -> Column:
    patterns = {
        "number": r"^(?:\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}|\d{3}-\d\d-\d{4}|\d{4}(?:[ -]\d{4}){3}"
        r"|[A-Z]{2}\d\d.{12,})$",
        "secret": r"^(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,6}[_-][\w-]{20,})$",
        "address": r"^[1-9]",
    }
    return when(
        is_certain(span) | _matches_kind_pattern(span, "value", patterns), 1
    ).otherwise(0)


def _label_dummy_value(span: Column) -> Column:
    patterns = {
        "number": r"^(?:(\d)(?:[ -]?\1)*+|0?1234567\d*|\d{1,3}(?: ?000)++"
        r"|(?:19|20)\d\d-(?:\d\d-\d\d|(?:19|20)\d\d)(?: \d\d)?)$",
        "secret": r"(?i)xxxx|changeme|your[_-]|^(?:[a-z]++[_-]){2}",
        "name": r"^(\S++) \1\b",
    }
    return when(_matches_kind_pattern(span, "value", patterns), -1).otherwise(0)


def _label_personal_gazetteer(span: Column) -> Column:
    patterns = {
        "name": rf"(?:^| )(?:{'|'.join(_GIVEN_NAMES)}) ",
        "secret": rf"^(?:{_KEY_PREFIXES})",
        "address": rf" (?:{_STREETS})$",
        "email": r"(?i)@(?:gmail|yahoo|hotmail|outlook|icloud|proton|gmx|mail)",
        # Issuer prefixes of the major card networks.
        "card": r"^(?:4|5[1-5]|3[47]|6011)",
    }
    return when(_matches_kind_pattern(span, "value", patterns), 1).otherwise(0)


def _label_public_gazetteer(span: Column) -> Column:
    patterns = {
        "name": rf"\b(?:{'|'.join(_PUBLIC_NAMES)})\b",
        "number": r"^97[89](?:-?\d){10}$",
    }
    return when(_matches_kind_pattern(span, "value", patterns), -1).otherwise(0)


def _label_personal_context(span: Column) -> Column:
    patterns = {
        kind: _build_context_pattern(words) for kind, words in _CONTEXT_KEYWORDS.items()
    }
    patterns |= dict.fromkeys(
        ("card", "phone", "number"), _build_context_pattern(_NUMBER_KEYWORDS, 2)
    )
    return when(_matches_kind_pattern(span, "before", patterns), 1).otherwise(0)


def _label_non_pii_context(span: Column) -> Column:
    has_keyword = span["before"].rlike(
        _build_context_pattern(f"(?:{_NON_PII_KEYWORDS})(?: no| number| the)?")
    )
    return when(
        has_keyword | span["after"].rlike(rf"(?i)^ ?(?:{_UNITS})\b"), -1
    ).otherwise(0)


def _label_near_contact_details(span: Column) -> Column:
    context = concat_ws("\n", span["before"], span["after"])
    return when(context.rlike(r"\w@[\w-]+\.\w|\+\d[\d ().-]{9}"), 1).otherwise(0)


LABELERS: dict[str, Callable[[Column], Column]] = {
    "strict_format": _label_strict_format,
    "filler": _label_dummy_value,
    "personal_gazetteer": _label_personal_gazetteer,
    "public_gazetteer": _label_public_gazetteer,
    "personal_context": _label_personal_context,
    "harmless_context": _label_non_pii_context,
    "beside_contact_details": _label_near_contact_details,
}

# Classifier features in addition to the span's kind and votes, as (field, pattern).
REGEX_FEATURES = {
    "long": ("value", r"^.{16}"),
    "grouped": ("value", r"\d[ .-]\d"),
    "letters_among_digits": ("value", r"\d[A-Za-z]++\d"),
    "assigned": ("before", r"""[=:] ?["']?$"""),
    "opens_sentence": ("before", r"(?:[.!?] |\n)\z"),
}

FEATURES = (*LABELERS, *KINDS, *REGEX_FEATURES)


def features(span: Column) -> Column:
    """Return a candidate's feature vector in `FEATURES` order: votes, then binary flags."""
    flags = [span["kind"] == kind for kind in KINDS]
    flags += [span[field].rlike(pattern) for field, pattern in REGEX_FEATURES.values()]
    return array(
        *(labeler(span) for labeler in LABELERS.values()),
        *(f.cast("int") for f in flags),
    )
