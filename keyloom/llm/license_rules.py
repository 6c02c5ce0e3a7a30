"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Sentence patterns apply to normalised text: lower case, without punctuation, "the", "version" and trailing ".0".
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Maps a ``sequence`` of sentence ids to a licence. ``A|B`` matches either id, and ``A?`` is optional."""

    license: str
    category: str
    sequence: str


# Ordered from least to most restrictive. A document gets the most restrictive category among its licences.
CATEGORIES = [
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
]

_GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|license)(?: terms(?: and conditions)? of)?(?: an?)? "
)
_BY_FSF = "(?: as published by free software foundation)?(?: either)?"
_GPL = f"(?:gnu )?(?:general public license|gpl){_BY_FSF}"
_LGPL = f"(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_BY_FSF}"
_AGPL = f"(?:gnu )?(?:affero general public license|agpl){_BY_FSF}"
_CC = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Licences that a single sentence can grant by name, as (SPDX id, category, name pattern).
_GNU_LICENSES = [
    ("AGPL-3.0", "copyleft", f"{_AGPL} 3"),
    ("LGPL-2.1", "copyleft", rf"{_LGPL} 2\.1"),
    ("LGPL-3.0", "copyleft", f"{_LGPL} 3"),
    ("GPL-2.0", "copyleft", f"{_GPL} 2"),
    ("GPL-3.0", "copyleft", f"{_GPL} 3"),
]
_CREATIVE_COMMONS_LICENSES = [
    (f"CC-BY{terms}-{version}.0", category, f"{_CC}{pattern} {version}")
    for terms, category, pattern in [
        ("", "permissive", ""),
        ("-SA", "copyleft", _SA),
        ("-ND", "restricted", _ND),
        ("-NC", "restricted", _NC),
        ("-NC-SA", "restricted", _NC + _SA),
        ("-NC-ND", "restricted", _NC + _ND),
    ]
    for version in (3, 4)
]
_OTHER_LICENSES = [
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("MIT", "permissive", "(?:mit|expat)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("ISC", "permissive", "isc"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1"),
    ("Zlib", "permissive", "zlib"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    ("GFDL-1.3", "copyleft", r"(?:gnu free documentation license|gfdl) 1\.3"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
]

# Maps sentence ids to patterns. The literal phrases are the opening words of the sentences in those licences.
SENTENCE_PATTERNS = {
    name: _GRANT_PATTERN + pattern
    for name, _, pattern in _GNU_LICENSES + _CREATIVE_COMMONS_LICENSES + _OTHER_LICENSES
} | {
    "OrLater": "or (?:at your option )?(?:any )?later",
    "Copyright": "copyright(?: c| copyright)? [0-9]{4}",
    "AllRightsReserved": "all rights reserved|tous droits réservés|alle rechte vorbehalten"
    "|todos los derechos reservados",
    "NoCopying": "unauthorized (?:copying|reproduction|use) .{0,80}is (?:strictly )?prohibited",
    "PublicDomain": "(?:released|dedicated|placed) (?:in|into|to) public domain",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "above copyright notice and this permission notice shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "AsIs": "software is provided (?:by .{1,80} )?as is",
}

# Prefilter: every known sentence contains one of these lower-case keywords. Any other sentence is ordinary text.
LICENSE_KEYWORDS = """licen right © permission distribut under software domain prohibit subject governed droits rechte
derechos""".split()
# A sentence that matches this pattern but none of the known sentences gets the id Unknown.
LEGAL_WORDING_PATTERN = (
    "(?<!not )(?:licensed under|(?:released|distributed|available) under .{0,80}license)|spdx license identifier"
    "|permission is (?:hereby )?granted"
)

# Licence headers usually reserve all rights first and then grant some. That does not make them proprietary.
_HEADER_SEQUENCE = "AllRightsReserved? Copyright?"
_BSD_SEQUENCE = f"{_HEADER_SEQUENCE} BsdGrant BsdSource BsdBinary"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_SEQUENCE} BsdAdvertising Text? BsdEndorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_SEQUENCE} BsdEndorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SEQUENCE),
    LicenseRule("MIT", "permissive", f"{_HEADER_SEQUENCE} MitGrant MitNotice"),
    LicenseRule("ISC", "permissive", f"{_HEADER_SEQUENCE} IscGrant AsIs"),
    *(
        LicenseRule(f"{name}-or-later", category, f"{_HEADER_SEQUENCE} {name} OrLater")
        for name, category, _ in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"{name}-only", category, f"{_HEADER_SEQUENCE} {name}")
        for name, category, _ in _GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, f"{_HEADER_SEQUENCE} {name}")
        for name, category, _ in _CREATIVE_COMMONS_LICENSES + _OTHER_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("LicenseRef-Proprietary", "proprietary", "AllRightsReserved|NoCopying"),
    LicenseRule("LicenseRef-Unknown", "unknown", "Unknown|MitGrant|IscGrant|BsdGrant"),
]
