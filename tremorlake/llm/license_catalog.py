"""Catalog of known license sentences and the rules that map sentence sequences to licenses."""

import re
from dataclasses import dataclass

# Placeholders for an unrecognised license sentence and an unrecognised SPDX identifier, respectively.
UNKNOWN = "Unknown"
UNKNOWN_LICENSE = "NOASSERTION"


@dataclass(frozen=True)
class LicenseRule:
    """Rule that matches a license by a notice naming it or by a ``sequence`` of sentences from its text.

    ``sequence`` is a regular expression over sentence IDs separated by single spaces.
    """

    license: str
    category: str
    sequence: str | None = None

    @property
    def pattern(self) -> str:
        return "|".join(filter(None, [self.sequence, re.escape(self.license)]))


# Case-insensitive prefilter: every known sentence must match at least one of these.
KEYWORDS = (
    "licen",
    "copy",
    "©",
    "right",
    "permi",
    "under",
    "as is",
    "distribut",
    "advertis",
    "domain",
    "commons",
    "cc[ -]?(?:by|0)",
)

# Regex replacements that map spelling variants in a lowercased sentence to their canonical form.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"^\d{1,2} (?!clause)": "",
    r"\b(?:version|ver|v) ?(\d)": "$1",
    r"\b(?:lesser|library) general public license\b": "lgpl license",
    r"\baffero general public license\b": "agpl license",
    r"\bgeneral public license\b": "gpl license",
    r"\bmozilla public license\b": "mpl license",
    r"\b([al]?gpl)v?(\d)": "$1 $2",
    r" as published by the free software foundation(?: either)?": "",
    r"(?<=\d) of the license\b": "",
    r"\bor (?:at your option )?(?:any )?later(?: version)?": "or later",
    r"\b(\d(?: \d)?(?: or later)?) of (the .{1,30} license)\b": "$2 $1",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

_WORK = "(?:this|the) (?:work|file|software|program|library|project|(?:source )?code(?: form)?|content|document|text)"
_GRANTED = "(?:licensed|released|distributed|published|provided|(?:made )?available)"
_FREE_SOFTWARE = "is free software you can redistribute it(?: and or modify it)?"

# Matches a full sentence that grants a license by name or consists only of its title. Group 1 captures the name.
NOTICE_PATTERN = (
    rf"(?:(?:(?:{_WORK} is )?{_GRANTED} under|{_WORK} {_FREE_SOFTWARE} under|{_WORK} is subject to) (?:the terms of )?"
    r"|(?=cc|.*\blicense\b))(.{1,80})"
)
# Stripped from license names before lookup: non-distinguishing words, a version's ".0" suffix, and spaces.
NAME_STOPWORDS_PATTERN = r"\b(?:the|an?|gnu|software|license|international|unported|generic|only|(?<=\d )0)\b| "
LICENSE_ALIASES = {
    "3 clause bsd": "BSD-3-Clause",
    "new bsd": "BSD-3-Clause",
    "2 clause bsd": "BSD-2-Clause",
    "simplified bsd": "BSD-2-Clause",
    "cc0": "CC0-1.0",
}

_CONDITIONS = "the above copyright notice(?: this list of conditions and the following disclaimer)?"
_HOLDER = ".{1,200}"

# Sentence ID -> pattern for standard license wording. Each pattern must match a full normalised sentence.
SENTENCE_PATTERNS = {
    "AllRights": f"(?:copyright {_HOLDER} )?all rights reserved",
    "Copyright": rf"copyright (?:c |copyright )?(?:19|20)\d\d(?: {_HOLDER})?",
    "PublicDomain": f"(?:{_WORK} is (?:hereby )?)?(?:released|dedicated|placed) (?:in|into|to) the public domain"
    f"|{_WORK} is in the public domain",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "MITGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software"
    "(?: and associated documentation files the software to deal in the software without restriction including without"
    " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    " and to permit persons to whom the software is furnished to do so subject to the following conditions)?",
    "MITNotice": "the above copyright notice and this permission notice shall be included in all copies"
    "(?: or substantial portions of the software)?",
    "ISCGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    " is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "BSDGrant": "redistribution and use in source and binary forms with or without modification are permitted provided"
    " that(?: the following conditions are met)?",
    "BSDSource": f"redistributions of source code must retain {_CONDITIONS}",
    "BSDBinary": f"redistributions in binary form must reproduce {_CONDITIONS} in the documentation"
    "(?: and or other materials provided with the distribution)?",
    "BSDAdvertising": "all advertising materials mentioning features or use of this software must display the following"
    f" acknowledge?ment(?: this product includes software developed by {_HOLDER})?",
    "BSDEndorse": f"(?:neither the names? of {_HOLDER} may|the names? of {_HOLDER} may not) be used to endorse or"
    " promote products derived from this software without specific prior written permission",
    "AsIs": f"(?:the|this) software is provided (?:by {_HOLDER} )?as is(?: (?:without|and) .*)?",
}

_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "GPL": ("3.0", "2.0", "1.0"),
    "LGPL": ("3.0", "2.1", "2.0"),
}
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC": "non_commercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}
# Require the disclaimer or the end of the text right after the clauses; anything else could be an added clause.
_END_OF_CLAUSES = "(?: AsIs|(?= $))"

# Stricter licenses come first so that they take precedence when a text matches several rules.
RULES = (
    LicenseRule(UNKNOWN_LICENSE, "unrecognised"),
    *(
        LicenseRule(f"{family}-{version}-{scope}", "copyleft")
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope in ("only", "or-later")
    ),
    LicenseRule("MPL-2.0", "copyleft"),
    *(
        LicenseRule(f"{name}-{version}", category)
        for name, category in _CREATIVE_COMMONS.items()
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
    ),
    LicenseRule("Apache-2.0", "permissive"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"BSDGrant BSDSource BSDBinary BSDAdvertising BSDEndorse{_END_OF_CLAUSES}",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"BSDGrant BSDSource BSDBinary BSDEndorse{_END_OF_CLAUSES}",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", f"BSDGrant BSDSource BSDBinary{_END_OF_CLAUSES}"
    ),
    LicenseRule("MIT", "permissive", f"MITGrant MITNotice{_END_OF_CLAUSES}"),
    LicenseRule("ISC", "permissive", f"ISCGrant{_END_OF_CLAUSES}"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
    LicenseRule("CC0-1.0", "public_domain"),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "(?:Copyright )?AllRights"),
)
