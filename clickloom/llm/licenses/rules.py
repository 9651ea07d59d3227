"""Parse licence signature rules. See `signatures.txt` for the format."""

import re
from dataclasses import dataclass
from functools import cache
from importlib import resources

SHORTHANDS = {
    "licence": "licen[cs]e",
    "the": "(?:the |an? )?",
    "v": "(?:v|v |ver |version )?",
    "granted": "(?:licen[cs]ed|released|distributed|published|provided|available|offered)",
    "gap": "(?:[^ ]+ ){0,8}?",
    "clauses": "(?:[^ ]+ ){0,100}?",
    "spdx": "spdx license identifier",
    "fsf": "as published by the free software foundation(?: either)?",
    "osi": "opensource org licenses?",
    "deed": "creativecommons org licenses",
    "commons": "creative commons(?: licen[cs]e| lizenz)?",
    "release": "(?:[1-4] 0|2 5)",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}


@dataclass(frozen=True)
class Rule:
    """A `pattern` to match in texts that contain the word `keyword`. A rule without a label only suppresses others."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse the rules in `text`, preserving their order and expanding shorthands."""
    rules = []
    for heading, body in re.findall(
        r"^\[(.+)\]\n((?:[^\[\n].*\n?|\n)*)", text, re.MULTILINE
    ):
        _, priority, confidence = heading.split()
        for line in body.splitlines():
            if line.strip() and not line.startswith("#"):
                label, keyword, pattern = line.split(maxsplit=2)
                pattern = re.sub(
                    r"\{([a-z]+)\}", lambda match: SHORTHANDS[match[1]], pattern.strip()
                )
                rules.append(
                    Rule(
                        None if label == "-" else label,
                        keyword,
                        pattern,
                        int(priority),
                        float(confidence),
                    )
                )
    return tuple(rules)


@cache
def default_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("signatures.txt")
        .read_text(encoding="utf-8")
    )
