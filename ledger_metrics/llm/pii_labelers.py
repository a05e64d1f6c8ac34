"""Patterns for candidate PII spans, and the noisy labeling functions that vote on them.

The patterns favour recall and only generate candidates. Each labeler votes positive (1), votes
negative (-1) or abstains (0).
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# Common given and family names.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Amanda Ana Andrew Anna Barbara Bob Carlos Carmen Charles Daniel David Elena
    Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia
    Karen Klaus Laura Linda Lucia Maria Marie Mark Mary Matthew Michael Mohammed Olivia Patricia
    Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei William""".split()
)
FAMILY_NAMES = frozenset(
    """Anderson Bernard Brown Chen Clark Davis Doe Dubois Dupont Fernandez Fischer Garcia Gonzalez
    Harris Hernandez Jackson Johnson Jones Khan Kim Kumar Lee Lopez Martin Martinez Meyer Miller
    Moore Müller Nguyen Patel Perez Robinson Rodriguez Sanchez Schmidt Schneider Singh Smith Taylor
    Thompson Wagner Walker Wang Weber White Williams Wilson Zhang""".split()
)
# Known email and street suffixes, and card, phone, IBAN and API key prefixes.
EMAIL_TLDS = tuple(
    ".com .org .net .edu .gov .io .info .de .fr .es .it .nl .uk .ca .jp".split()
)
STREET_TYPES = tuple(
    "Street Avenue Road Boulevard Lane Drive Court Square Ave Blvd Rd".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
CALLING_CODES = (
    "+1",
    "+7",
    "+31",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+61",
    "+81",
    "+86",
    "+91",
)
IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE".split())
KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")

# Context keywords suggesting that the following number or name is not PII.
IMPERSONAL_CUES = re.compile(
    r"(?i)\b(?:version|release|build|section|chapter|figure|isbn|sku|order|invoice|serial|part"
    r"|model|ticket|tracking|ref|checksum|commit)\b(?: (?:no|number|id))?\W{0,3}$"
)
CONTEXT_CHARS = 32

_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_STREET_TYPE = f"(?:{'|'.join(STREET_TYPES)})"
_GIVEN_NAME = f"(?:{'|'.join(sorted(GIVEN_NAMES))})"
_SALUTATION = r"(?:(?:Mrs?|Ms|Dr|Prof)\.?|Dear|[Nn]ame is|Name:)"
_ASSIGNMENT = """(?i:password|passwd|pwd|secret|token|api_?key)["']? ?[=:]"""
_KEY = f"(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}"
_AREA_CODE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"


@dataclass(frozen=True)
class Kind:
    """A PII entity type, with its candidate pattern and labeler configuration.

    The candidate is the last matched group of `pattern`, or the full match if no group matched.
    `trigger` is a cheap RE2 prefilter that matches every text containing a candidate. The format
    validator and the gazetteer lookup return None to abstain. If a match fails at the start of a
    run of `run` characters, it fails throughout, so the run is skipped to keep the search linear.
    """

    name: str
    pattern: str
    trigger: str
    is_well_formed: Callable[[str], bool | None]
    is_known: Callable[[str], bool | None]
    cues: str
    run: str | None = None

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of the leftmost non-overlapping candidates."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match.span(match.lastindex or 0)
            position = match.end()

    def votes(self, text: str, start: int, end: int) -> list[int]:
        """Return each labeler's vote on a candidate, in LABELERS order."""
        value = text[start:end]
        left_context = text[max(start - CONTEXT_CHARS, 0) : start]
        is_embedded = left_context[-1:].isalnum() or text[end : end + 1].isalnum()
        labels = (
            self.is_well_formed(value),
            self.is_known(value),
            _vote_for_if(re.search(rf"(?i)\b(?:{self.cues})\b", left_context)),
            _vote_against_if(IMPERSONAL_CUES.search(left_context)),
            _vote_against_if(is_embedded),
        )
        return [0 if label is None else 1 if label else -1 for label in labels]


LABELERS = ("format", "gazetteer", "personal_context", "impersonal_context", "embedded")


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_public_address(value: str) -> bool | None:
    try:
        return ipaddress.ip_address(value).is_global
    except ValueError:
        return None


def _is_card(value: str) -> bool:
    digits = _digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_issued_ssn(value: str) -> bool:
    return not re.match(r"000|666|9|...-00|.*0000$", value)


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 7 and not (value.isalpha() and value[1:].islower())


def _is_known_name(value: str) -> bool | None:
    return _vote_for_if(value.split()[-1] in FAMILY_NAMES)


def _vote_for_if(condition: object) -> bool | None:
    """Return a positive vote if the condition holds; otherwise abstain."""
    return True if condition else None


def _vote_against_if(condition: object) -> bool | None:
    """Return a negative vote if the condition holds; otherwise abstain."""
    return False if condition else None


def _abstain(value: str) -> None:
    return None


# Well-formed spans of these kinds are always reported, regardless of the classifier score.
RULE_KINDS = (
    Kind(
        "email",
        rf"{_LOCAL_PART}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        trigger="@",
        is_well_formed=lambda value: True,
        is_known=lambda value: _vote_for_if(value.lower().endswith(EMAIL_TLDS)),
        cues="e-?mail|contact|write to|reach|correo|courriel",
        run=_LOCAL_PART,
    ),
    Kind(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        is_well_formed=_is_ipv4,
        is_known=_is_public_address,
        cues="ip|address|host|client|login",
        run="[0-9]",
    ),
    Kind(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        trigger="[0-9](?:[ -]?[0-9]){12}",
        is_well_formed=_is_card,
        is_known=lambda value: _vote_against_if(not value.startswith(CARD_PREFIXES)),
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        is_well_formed=lambda value: 8 <= len(_digits(value)) <= 15,
        is_known=lambda value: _vote_for_if(
            value.startswith(CALLING_CODES) and len(value) > 10
        ),
        cues="phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
)

LEARNED_KINDS = (
    Kind(
        "local_phone",
        f"(?<![0-9][ .-])(?<![0-9+]){_AREA_CODE}[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        is_well_formed=lambda value: min(_digits(value)[:4:3]) >= "2",
        is_known=_abstain,
        cues=RULE_KINDS[-1].cues,
    ),
    Kind(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?![\w:])",
        trigger="[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        is_well_formed=lambda value: _is_public_address(value) is not None,
        is_known=lambda value: _vote_for_if(_is_public_address(value)),
        cues="ip|ipv6|address|host|client|login",
    ),
    Kind(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger="[0-9]-[0-9]{2}-[0-9]",
        is_well_formed=_is_issued_ssn,
        is_known=_abstain,
        cues="ssn|social security|taxpayer",
    ),
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        is_well_formed=_is_iban,
        is_known=lambda value: _vote_against_if(not value.startswith(IBAN_COUNTRIES)),
        cues="iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "secret",
        rf"""{_ASSIGNMENT} ?["']?([^\s"']{{5,}}[^\s"'.,;])|({_KEY})""",
        trigger=f"{_ASSIGNMENT}|{_KEY}",
        is_well_formed=_looks_random,
        is_known=lambda value: _vote_for_if(value.startswith(KEY_PREFIXES)),
        cues="password|passwd|pwd|secret|token|key|api_?key",
    ),
    Kind(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_NAME}){{1,3}} {_STREET_TYPE}\b",
        trigger=f"[0-9](?: [A-ZÀ-Þ][a-zß-ÿ]+)+ {_STREET_TYPE}",
        is_well_formed=lambda value: not value.startswith("0"),
        is_known=lambda value: True,
        cues="address|lives?|living|ship|deliver|resides?",
    ),
    Kind(
        "name",
        rf"\b(?:{_SALUTATION} ({_NAME}(?: {_NAME})?)|({_GIVEN_NAME} {_NAME}))\b",
        trigger=f"(?:{_SALUTATION}|{_GIVEN_NAME}) [A-ZÀ-Þ]",
        is_well_formed=lambda value: _vote_against_if(re.fullmatch(r"(.+) \1", value)),
        is_known=_is_known_name,
        cues="mrs?|ms|dr|prof|dear|name|signed|patient",
    ),
)

KINDS = RULE_KINDS + LEARNED_KINDS
