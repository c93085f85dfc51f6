"""Sentence patterns for licence scanning, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against a normalised sentence: lower case, American spelling, "n't"
expanded to "not", and all punctuation except the dot in a version number replaced by single spaces.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that detects a licence from consecutive sentence identifiers. ``NAME?`` marks an optional sentence."""

    licence: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# Every known sentence contains one of these keywords. Any other sentence that does is unrecognised legal text.
LEGAL_TERMS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights",
        "warrant",
        "permission",
        "redistribut",
        "liable",
        "acknowledg",
    ),
    *(
        "public domain",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "under mit",
        "under bsd",
        "under apache",
    ),
)

_NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been |yet |currently )?"
_CONTRAST_PATTERN = r"(?:not|nor|neither|never|except|instead|rather|unlike|than) "
_GRANT_PATTERN = (
    rf"\b(?=[lrdpasmg])(?<!{_NEGATION_PATTERN})(?:(?:licensed|released|distributed|published|available|provided|shared|modify it)"
    rf" under|spdx license identifier|^license|subject to the terms of|governed by) (?:(?!{_CONTRAST_PATTERN})\S+ ){{0,12}}?"
)
_GPL_PATTERN = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)(?: as published by the free software foundation)?(?: either)?"
_CREATIVE_COMMONS_PATTERN = r"(?:cc by|creative commons (?:attribution|by))"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"


def _version_pattern(version: str) -> str:
    return (
        r" ?(?:license )?(?:version |v ?)?"
        + version.replace(".0", "(?:.0)?").replace(".", r"\.")
        + r"(?![.\w])"
    )


# Licences that a single sentence can grant. Each entry has the SPDX identifier (or its prefix if no version is given),
# the category, and a pattern for the licence name.
_NAMED_LICENCES = [
    (
        "AGPL-3.0",
        "copyleft",
        rf"(?:affero {_GPL_PATTERN}|agpl){_version_pattern('3.0')}",
    ),
    (
        "AGPL-1.0",
        "copyleft",
        rf"(?:affero {_GPL_PATTERN}|agpl){_version_pattern('1.0')}",
    ),
    (
        "AGPL",
        "copyleft",
        rf"(?>affero {_GPL_PATTERN}(?: agpl)?|agpl)(?!{_version_pattern('3.0')}|{_version_pattern('1.0')})",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        rf"(?:lesser {_GPL_PATTERN}|lgpl){_version_pattern('3.0')}",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        rf"(?:lesser {_GPL_PATTERN}|lgpl){_version_pattern('2.1')}",
    ),
    (
        "LGPL",
        "copyleft",
        rf"(?>lesser {_GPL_PATTERN}|lgpl)(?!{_version_pattern('3.0')}|{_version_pattern('2.1')})",
    ),
    *(
        (
            licence,
            "copyleft",
            rf"(?<!lesser |affero |lesser gnu |affero gnu |public license )(?>{_GPL_PATTERN}){version}",
        )
        for licence, version in (
            ("GPL-3.0", _version_pattern("3.0")),
            ("GPL-2.0", _version_pattern("2.0")),
            ("GPL", rf"\b(?!{_version_pattern('3.0')}|{_version_pattern('2.0')})"),
        )
    ),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public|mpl){_version_pattern('2.0')}"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public|epl){_version_pattern('2.0')}"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_version_pattern('2.0')}"),
    (
        "Apache",
        "permissive",
        rf"(?>apache(?: software| style)?)(?!{_version_pattern('2.0')})(?: license|$| \d)",
    ),
    (
        "MIT",
        "permissive",
        r"(?:mit (?:style )?license|(?<=under |under the |identifier |^license |or |and )mit\b)",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|revised|modified) bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    (
        "BSD",
        "permissive",
        r"(?<!clause |new |revised |modified |simplified )bsd\b(?! [23] clause)",
    ),
    ("ISC", "permissive", r"isc\b"),
    ("CC0-1.0", "public-domain", r"(?:cc ?0|creative commons zero)\b"),
    ("Unlicense", "public-domain", r"unlicense\b"),
    *(
        (
            f"CC-BY{variant}{suffix}",
            category,
            f"{_CREATIVE_COMMONS_PATTERN}{variant_pattern}{version}",
        )
        for variant, category, variant_pattern in (
            ("-NC-ND", "non-commercial", _NC + _ND),
            ("-NC-SA", "non-commercial", _NC + _SA),
            ("-NC", "non-commercial", _NC),
            ("-ND", "no-derivatives", _ND),
            ("-SA", "copyleft", _SA),
            ("", "permissive", ""),
        )
        for suffix, version in (
            ("-4.0", _version_pattern("4.0")),
            ("-3.0", _version_pattern("3.0")),
            (
                "",
                rf"\b(?!{_NC}|{_ND}|{_SA}|{_version_pattern('4.0')}|{_version_pattern('3.0')})",
            ),
        )
    ),
]

# Distinctive phrases that identify the sentences of standard licence texts and file headers.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"^copyright \S|\bcopyright (?:c |©|\d{4})|©",
    "RESERVED": r"\ball rights reserved\b",
    "DEDICATION": rf"\b(?<!{_NEGATION_PATTERN})(?:released|placed|dedicated|is) (?:into|in|to) the public domain\b",
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": r"the above copyright notice and this permission notice .*shall be included in all copies",
    "AS_IS": r"the software is provided as is without warranty of any kind",
    "NO_LIABILITY": r"in no event shall the .{1,80} be liable for any",
    "ISC_PERMISSION": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or "
    r"without fee is hereby granted provided that",
    "ISC_AS_IS": r"the software is provided as is and the authors? disclaims? all warranties",
    "BSD_PERMISSION": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software without specific prior",
    "BSD_AS_IS": r"this software is provided by .{1,80} as is and any express or implied warranties",
    "APACHE_COPY": r"you may obtain a copy of the license at",
    "APACHE_AS_IS": r"software distributed under the license is distributed on an as is basis",
    "APACHE_SEE": r"see the license for the specific language governing permissions",
    "GNU_LATER": r"\bor at your option any later version\b|\b(?:[al]?gpl ?|version )v?\d(?:\.\d)? or later\b",
    "GNU_AS_IS": r"is distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": r"see the gnu (?:\w+ )?general public license for more details",
    "GNU_COPY": r"you should have received a copy of the gnu",
    **{
        f"GRANT_{licence}": _GRANT_PATTERN + name_pattern
        for licence, _, name_pattern in _NAMED_LICENCES
    },
}

# Rules apply in order and consume the sentences they match, so each text must precede any shorter ones it contains.
RULES = [
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT BSD_AS_IS NO_LIABILITY?",
    ),
    LicenceRule(
        "BSD-2-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_AS_IS NO_LIABILITY?",
    ),
    LicenceRule(
        "MIT", "permissive", "MIT_PERMISSION MIT_CONDITION AS_IS? NO_LIABILITY?"
    ),
    LicenceRule("MIT-0", "permissive", "MIT_PERMISSION AS_IS NO_LIABILITY?"),
    LicenceRule("ISC", "permissive", "ISC_PERMISSION ISC_AS_IS? NO_LIABILITY?"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        "GRANT_Apache-2.0 APACHE_COPY APACHE_AS_IS? APACHE_SEE?",
    ),
    *(
        LicenceRule(
            f"{licence}-or-later",
            "copyleft",
            f"GRANT_{licence} GNU_LATER GNU_AS_IS? GNU_SEE? GNU_COPY?",
        )
        for licence in ("AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "GPL-3.0", "GPL-2.0")
    ),
    *(
        LicenceRule(licence, category, f"GRANT_{licence}")
        for licence, category, _ in _NAMED_LICENCES
    ),
    LicenceRule("Public-Domain", "public-domain", "DEDICATION"),
    LicenceRule("All-Rights-Reserved", "proprietary", "RESERVED"),
]
