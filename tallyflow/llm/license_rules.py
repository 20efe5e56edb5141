"""Detection rules for licences and rights statements.

Each pattern is a regular expression over normalized text (lowercase words separated by single spaces),
so ``GPL-2.0`` becomes ``gpl 2 0``. Patterns must match whole words. Keywords act as a prefilter: a rule
is evaluated only on texts containing one of its keywords, so every match must include at least one.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities. Rules that identify the licence terms more specifically take precedence.
HINT, NAME, VERSION, VARIANT, WORDING = range(1, 6)
CONFIDENCE = {HINT: 0.3, NAME: 0.6, VERSION: 0.8, VARIANT: 0.9, WORDING: 1.0}


class Rule(NamedTuple):
    """A licence detection rule. Matches of a ``base`` rule are reported even if another rule takes precedence."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int = NAME
    base: bool = False


# Each table row is (label, keywords, pattern).
_BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

# Excerpts from licence texts and standard notices.
_LICENSE_TEXT_PATTERNS = (
    (
        "0bsd",
        "granted",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "agpl",
        "remote",
        "remote network interaction use with the gnu general public license",
    ),
    (
        "apache-1.1",
        "acknowledgment",
        "the redistribution if any must include the following acknowledgment",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic",
        "artistic",
        "some semblance of artistic control over the development of the package",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    (
        "blessing",
        "forgiveness",
        "may you find forgiveness for yourself and forgive others",
    ),
    (
        "boost-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions (?:of source code must retain|in binary form must reproduce)",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl",
        "copyleft",
        "is a free copyleft license for software and other kinds of works",
    ),
    (
        "hpnd",
        "granted",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "granted",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "granted",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl",
        "font",
        "no modified version of the font software may use the reserved font name",
    ),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "us-government",
        "government",
        "(?:is|as) a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# Exceptions and named variants of other licences.
_VARIANTS = (
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("bison-exception", "bison", "bison (?:parser )?exception"),
    (
        "bsd-2-clause",
        "bsd",
        "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)(?: licen[cs]e)?",
    ),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    (
        "bsd-2-clause-patent",
        "bsd",
        "bsd (?:2 clause )?(?:plus )?patent(?: licen[cs]e)?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        "(?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd licen[cs]e"),
    ("bsd-3-clause-clear", "bsd", "clear bsd licen[cs]e|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        "(?:4|four) clause bsd|bsd (?:4|four) clause|(?:original|old) bsd licen[cs]e",
    ),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "commons", "commons clause"),
    ("font-exception", "font", "font (?:embedding )?exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("mit-0", "attribution", "mit no attribution"),
    ("openssl-exception", "openssl", "openssl (?:linking )?exception"),
)

# Versioned licences. The fourth column lists the versions.
_VERSIONED = (
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)", "1.0 3.0"),
    ("apache", "apache", "apache (?:software |public )?licen[cs]e", "1.0 1.1 2.0"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("blue-oak", "oak", "blue oak model licen[cs]e", "1.0"),
    ("boost", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.1"),
    (
        "cddl",
        "distribution",
        "common development and distribution licen[cs]e",
        "1.0 1.1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data licen[cs]e agreement) permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "(?:cdla|community data licen[cs]e agreement) sharing",
        "1.0",
    ),
    (
        "cecill",
        "cecill",
        "cecill(?: free software)?(?: licen[cs]e)?(?: agreement)?",
        "1.1 2.0 2.1",
    ),
    ("cpal", "attribution", "common public attribution licen[cs]e", "1.0"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", "1.0"),
    ("efl", "eiffel", "eiffel forum licen[cs]e", "1.0 2.0"),
    ("elastic", "elastic", "elastic licen[cs]e", "2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?", "1.0 2.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("ipl", "ibm", "ibm public licen[cs]e", "1.0"),
    ("lal", "art", "free art licen[cs]e|licence art libre", "1.2 1.3"),
    (
        "lgpl",
        "lesser library",
        "(?:gnu )?(?:lesser|library) (?:general public licen[cs]e|gpl)",
        "2.0 2.1 3.0",
    ),
    ("lppl", "latex", "latex project public licen[cs]e", "1.2 1.3 1.3c"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mulan-psl", "mulan", "mulan (?:permissive software licen[cs]e|psl)", "1.0 2.0"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("npl", "netscape", "netscape public licen[cs]e", "1.0 1.1"),
    ("odbl", "database", "open database licen[cs]e", "1.0"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e", "1.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("ogl", "government", "open government licen[cs]e", "1.0 2.0 3.0"),
    ("openldap", "openldap", "openldap public licen[cs]e", "2.7 2.8"),
    ("opl", "publication", "open publication licen[cs]e", "1.0"),
    ("osl", "software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("pddl", "dedication", "public domain dedication and licen[cs]e", "1.0"),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("psf", "python", "python (?:software foundation )?licen[cs]e", "2.0"),
    ("qpl", "q", "q public licen[cs]e", "1.0"),
    ("rpl", "reciprocal", "reciprocal public licen[cs]e", "1.1 1.5"),
    ("spl", "sun", "sun public licen[cs]e", "1.0"),
    ("sspl", "server", "server side public licen[cs]e", "1.0"),
    ("upl", "permissive", "universal permissive licen[cs]e", "1.0"),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
)
_ALLOW_LATER_VERSIONS = ("agpl", "gfdl", "gpl", "lgpl")

_NAMES = (
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("beerware", "beerware beer", "beerware|beer ware licen[cs]e"),
    ("bsd", "bsd", "bsd (?:style |like )?licen[cs]ed?"),
    ("bzip2", "bzip2", "bzip2 licen[cs]e"),
    (
        "cc0",
        "cc0 zero",
        "cc0(?: 1 0)?|(?:cc|creative commons) zero|creativecommons org publicdomain zero",
    ),
    ("cddl", "cddl", "cddl"),
    ("curl", "curl", "curl licen[cs]e"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("eula", "eula agreement", "eula|end user licen[cs]e agreement"),
    ("eupl", "eupl", "eupl"),
    ("freetype", "freetype", "freetype (?:project )?licen[cs]e"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", "icu licen[cs]e"),
    ("ijg", "jpeg", "independent jpeg group licen[cs]e"),
    ("imagemagick", "imagemagick", "imagemagick licen[cs]e"),
    ("isc", "isc", "isc licen[cs]ed?|spdx license identifier isc"),
    ("json", "json", "json licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e"),
    ("miros", "miros", "miros licen[cs]e"),
    ("mit", "licence licensed licenced", "mit licen(?:ce|[cs]ed)"),
    ("mit", "expat", "expat licen[cs]e"),
    (
        "mit",
        "spdx opensource",
        "(?:spdx license identifier|opensource org licenses?) mit",
    ),
    ("mit", "licence licencia", "(?:sous licence|bajo (?:la )?licencia) mit"),
    ("ms-pl", "microsoft pl", "microsoft public licen[cs]e|ms pl"),
    ("ms-rl", "microsoft rl", "microsoft reciprocal licen[cs]e|ms rl"),
    ("ncsa", "ncsa", "ncsa (?:open source )?licen[cs]e"),
    ("openrail", "openrail rail", "openrail|open rail [dms] licen[cs]e"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) licen[cs]e"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|small business|shield|strict|perimeter)",
    ),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    (
        "public-domain",
        "domain",
        "(?:placed|released|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "mark", "public ?domain mark"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|de dominio público",
    ),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?licen[cs]e"),
    ("unicode", "unicode", "unicode (?:inc )?licen[cs]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("vim", "vim", "vim licen[cs]e"),
    (
        "w3c",
        "w3c",
        "w3c (?:software|document|software and document) (?:notice and )?licen[cs]e",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", "wxwindows (?:library )?licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[zż]one"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
)

# Generic rights statements that don't identify a specific licence.
_HINTS = (
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("dual-license", "dual", "dual licen[cs]ed?"),
    (
        "no-redistribution",
        "redistribute redistribution",
        "do not redistribute|not for redistribution",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("see-license-file", "file", "see the (?:licen[cs]e|copying) (?:md |txt )?file"),
    ("spdx-tag", "spdx", "spdx license identifier"),
)

# Abbreviations of Creative Commons conditions, mapped to patterns for their full names.
_CREATIVE_COMMONS_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CREATIVE_COMMONS_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")


def _build_versioned_rules() -> Iterator[Rule]:
    """Yield rules for each licence's unversioned name, versioned names and short identifiers such as GPLv3."""
    for label, keywords, name, versions in _VERSIONED:
        yield Rule(label, tuple(keywords.split()), name)
        *_, short_name = label_parts = label.split("-")
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = (
                f"{major}(?: 0|(?! [0-9]{{1,2}} ))"
                if minor == "0"
                else f"{major} {minor}"
            )
            publisher = "(?: as published by the free software foundation)?(?: either)?"
            forms = (
                (
                    keywords.split(),
                    f"(?:{name})(?: {short_name})?{publisher} (?:version |v ?)?{version_pattern}",
                ),
                (
                    (short_name, f"{short_name}{major}", f"{short_name}v{major}"),
                    f"{' '.join(label_parts)} ?(?:version |v ?)?{version_pattern}",
                ),
            )
            for rule_keywords, pattern in forms:
                yield Rule(f"{label}-{version}", tuple(rule_keywords), pattern, VERSION)
                if label in _ALLOW_LATER_VERSIONS:
                    or_later_pattern = f"{pattern}(?: of the license)? or (?:at your option )?(?:any )?later"
                    yield Rule(
                        f"{label}-{version}-or-later",
                        tuple(rule_keywords),
                        or_later_pattern,
                        VARIANT,
                    )


def _build_creative_commons_rules() -> Iterator[Rule]:
    """Yield rules for each Creative Commons licence's abbreviation, full name and URL."""
    for terms in _CREATIVE_COMMONS_LICENSES:
        label = "cc-" + terms.replace(" ", "-")
        version_pattern = "(?: [1-4] [05])?"
        full_name = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split())
        yield Rule(label, ("cc",), f"cc {terms}{version_pattern}", VERSION)
        yield Rule(
            label,
            ("attribution",),
            f"(?:creative commons|cc) {full_name}{version_pattern}",
            VERSION,
        )
        yield Rule(
            label,
            ("creativecommons",),
            f"creativecommons org licenses {terms}{version_pattern}",
            VERSION,
        )


def _build_rules(
    table: tuple[tuple[str, str, str], ...], priority: int, base: bool = False
) -> list[Rule]:
    return [
        Rule(label, tuple(keywords.split()), pattern, priority, base)
        for label, keywords, pattern in table
    ]


RULES = (
    *_build_rules(_BASE_PHRASES, NAME, base=True),
    *_build_rules(_LICENSE_TEXT_PATTERNS, WORDING),
    *_build_rules(_VARIANTS, VARIANT),
    *_build_creative_commons_rules(),
    *_build_versioned_rules(),
    *_build_rules(_NAMES, NAME),
    *_build_rules(_HINTS, HINT),
)
