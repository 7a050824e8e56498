"""Signatures for detecting common licenses by name, URL or well-known license text.

Patterns match lowercase tokens separated by single spaces, so "GPL-2.0" is matched as ``gpl 2 0``. Labels follow
lowercase SPDX identifiers, omitting the version when the notice does not specify one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Signature priorities. A detection's confidence is its priority divided by 100.
PHRASE, NAME, VERSION, WORDING = 50, 70, 90, 95


class Signature(NamedTuple):
    """A detection rule. ``pattern`` only runs on texts containing all ``keywords``; ``a|b`` accepts either word."""

    label: str
    keywords: str
    pattern: str
    priority: int

    @property
    def gate(self) -> list[set[str]]:
        return [set(group.split("|")) for group in self.keywords.split()]


BASE_PHRASES = (
    Signature("cc-by", "cc", "cc by", PHRASE),
    Signature("gpl", "general public license", "general public license", PHRASE),
    Signature("reserved", "reserved rights", "all rights reserved", PHRASE),
)

_LICENSE = "licen[cs]e"
_LICENSE_WORD = "license|licence"

# Versioned licenses: (label, name keyword, name pattern, abbreviation, versions).
_VERSIONED_LICENSES = (
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}", "gpl", "1.0 2.0 3.0"),
    (
        "lgpl",
        "lesser|library",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
        "lgpl",
        "2.0 2.1 3.0",
    ),
    ("agpl", "affero", f"(?:gnu )?affero general public {_LICENSE}", "agpl", "1.0 3.0"),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE}",
        "gfdl",
        "1.1 1.2 1.3",
    ),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "epl", "1.0 2.0"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE}",
        "cddl",
        "1.0 1.1",
    ),
    ("eupl", "european", f"european union public {_LICENSE}", "eupl", "1.0 1.1 1.2"),
    ("artistic", "artistic", f"artistic {_LICENSE}", "artistic", "1.0 2.0"),
    ("afl", "academic", f"academic free {_LICENSE}", "afl", "2.0 2.1 3.0"),
    ("osl", "software", f"open software {_LICENSE}", "osl", "2.0 2.1 3.0"),
    ("ecl", "educational", f"educational community {_LICENSE}", "ecl", "1.0 2.0"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "ofl", "1.0 1.1"),
    ("odbl", "database", f"open database {_LICENSE}", "odbl", "1.0"),
    ("ogl-uk", "government", f"open government {_LICENSE}", "ogl", "1.0 2.0 3.0"),
    ("bsl", "boost", f"boost software {_LICENSE}", "bsl", "1.0"),
    ("busl", "business", f"business source {_LICENSE}", "busl", "1.1"),
    ("sspl", "server", f"server side public {_LICENSE}", "sspl", "1.0"),
    ("cpl", "common", f"common public {_LICENSE}", "cpl", "1.0"),
    ("zpl", "zope", f"zope public {_LICENSE}", "zpl", "2.0 2.1"),
    ("cecill", "cecill", f"cecill (?:free software )?{_LICENSE}", "cecill", "2.0 2.1"),
)

# Licenses that have "-only" and "-or-later" variants, and the patterns that identify each variant.
_WITH_LATER_VERSIONS = ("gpl", "lgpl", "agpl", "gfdl")
_VERSION_SCOPES = (
    (
        "or-later",
        "later|newer|higher",
        "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    ),
    ("only", "only", "only"),
)

# Creative Commons license terms, mapping each abbreviation to a pattern for its full name.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative)?s",
}
_CC_VARIANTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Other license names and terms of use: (label, keywords, pattern).
_LICENSE_NAMES = (
    (
        "mit",
        f"mit {_LICENSE_WORD}|licensed",
        f"mit (?:x11 |expat |style )?{_LICENSE}d?",
    ),
    ("mit", "mit spdx", "spdx license identifier mit"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised) bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
    ("0bsd", "0bsd|bsd", f"(?:0bsd|zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("isc", "isc", f"isc {_LICENSE}|spdx license identifier isc"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python|psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby"),
    ("artistic", "perl", "same terms as perl(?: itself)?"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:data files and software |inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("lppl", "latex|lppl", f"latex project public {_LICENSE}|lppl"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|small business|strict|perimeter)",
    ),
    ("commons-clause", "commons clause", f"commons clause {_LICENSE} condition"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("cpal", "attribution common", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("spl", f"sun {_LICENSE_WORD}", f"sun public {_LICENSE}"),
    ("sissl", "standards sun", f"sun industry standards source {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("watcom", "watcom", f"(?:sybase )?open watcom public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}|same terms as vim(?: itself)?"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("hpnd", "historical disclaimer", "historical permission notice and disclaimer"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    (
        "bsd-3-clause-clear",
        "bsd clear",
        f"clear bsd {_LICENSE}|bsd 3 clause clear(?: {_LICENSE})?",
    ),
    (
        "bsd-2-clause-patent",
        "bsd patent",
        f"bsd 2 clause (?:plus )?patent(?: {_LICENSE})?",
    ),
    ("cecill-b", "cecill", f"cecill b(?: {_LICENSE})?"),
    ("cecill-c", "cecill", f"cecill c(?: {_LICENSE})?"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("tapr-ohl", "tapr", f"tapr open hardware {_LICENSE}"),
    ("shl", "solderpad", f"solderpad (?:hardware )?{_LICENSE}"),
    ("ipa", "ipa font", f"ipa font {_LICENSE}"),
    ("ubuntu-font", "ubuntu font", f"ubuntu font {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("parity", "parity", f"parity public {_LICENSE}"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("confluent", "confluent", f"confluent community {_LICENSE}"),
    ("rsal", "redis", f"redis source available {_LICENSE}"),
    ("ms-rsl", "microsoft", f"microsoft reference source {_LICENSE}"),
    ("llama", "llama", f"llama(?: [0-9]){{0,2}} community {_LICENSE}"),
    ("gemma", "gemma", "gemma terms of use"),
    ("opubl", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game|gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("c-uda", "computational agreement", "computational use of data agreement"),
    ("o-uda", "agreement open", "open use of data agreement"),
    ("ogl-canada", "canada government", f"open government {_LICENSE} canada"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("iodl", "italian", f"italian open data {_LICENSE}"),
    ("kogl", "korea", f"korea open government {_LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("universal-foss-exception", "foss", "universal foss exception"),
    ("openrail", "openrail|rail", "openrail(?: m)?|open rail m"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("beerware", "beer|beerware", f"beer ?ware {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|gnu org licenses gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl|fdl", "gfdl|gnu fdl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    (
        "cc0",
        "zero commons|creativecommons",
        "creative commons zero|creativecommons org publicdomain zero",
    ),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("odc-by", "attribution data", f"open data commons attribution {_LICENSE}"),
    (
        "cdla",
        "community|cdla agreement|permissive|sharing",
        f"community data {_LICENSE} agreement|cdla (?:permissive|sharing)",
    ),
    ("lal", f"art {_LICENSE_WORD}", f"free art {_LICENSE}|licence art libre"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    (
        "public-domain",
        "domain public",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain public",
        "this (?:work|file|text|image|software|code) is in the public domain",
    ),
    ("public-domain", "domain mark", "public domain mark"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    ("crown-copyright", "crown copyright", "crown copyright"),
    ("some-rights-reserved", "reserved some", "some rights reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "drets", "tots els drets reservats"),
    ("reserved", "wszelkie", "wszelkie prawa zastrze[żŻz]one"),
    ("reserved", "vyhrazena", "v[šŠs]echna pr[áÁa]va vyhrazena"),
    ("reserved", "fenntartva", "minden jog fenntartva"),
    ("reserved", "drepturile", "toate drepturile (?:sunt )?rezervate"),
    ("reserved", "rettigheder", "alle rettigheder forbehold(?:es|t)"),
    ("reserved", "rettigheter", "alle rettigheter (?:forbeholdt|reservert)"),
    (
        "reserved",
        "rättigheter|rÄttigheter",
        "alla r[äÄ]ttigheter f[öÖ]rbeh[åÅ]ll(?:na|s)",
    ),
    ("reserved", "oikeudet", "kaikki oikeudet pid[äÄ]tet[äÄ]{2}n"),
    ("reserved", "hakları|haklari", "t[üÜu]m haklar[ıi] sakl[ıi]d[ıi]r"),
    ("reserved", "cipta", "hak cipta dilindungi"),
    ("reserved", "защищены|ЗАЩИЩЕНЫ", "[Вв]се права защищены|ВСЕ ПРАВА ЗАЩИЩЕНЫ"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", f"agreement {_LICENSE_WORD}", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial|noncommercial only",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "no-mining",
        "mining",
        "text and data mining (?:rights are reserved|is (?:prohibited|not permitted))",
    ),
    (
        "no-mining",
        "train|training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
)

# Distinctive excerpts that identify a license text: (label, keywords, pattern).
_LICENSE_WORDINGS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "isc",
        "fee",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of(?: [^ ]+){1,12} nor the names of its contributors may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    (
        "latex2e",
        "verbatim",
        "permission is granted to make and distribute verbatim copies of this manual",
    ),
    ("ietf-trust", "ietf", "subject to bcp 78 and the ietf trust"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    ("public-domain", "restrictions copyright", "no known copyright restrictions"),
    (
        "reserved",
        "nachdruck",
        "nachdruck(?: auch auszugsweise)? (?:verboten|nur mit(?: [^ ]+){0,2} genehmigung)",
    ),
    ("reserved", "interdite", "toute reproduction(?: [^ ]+){0,8} interdite"),
    ("reserved", "prohibida", "prohibida (?:la|su) reproducci[óÓo]n total o parcial"),
    (
        "us-government",
        "government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "reserved",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,8} is (?:strictly )?prohibited",
    ),
)


def _version_pattern(version: str) -> str:
    """Build a regex for a version number. "2.0" also matches "2", unless it is the start of e.g. "2.1"."""
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        "(?: 0|(?! [1-9](?: |$)))" if minor == "0" else f" {minor}"
    )


def _build_versioned_signatures() -> Iterator[Signature]:
    for label, keyword, name, abbr, versions in _VERSIONED_LICENSES:
        name_keywords = f"{keyword} {_LICENSE_WORD}"
        yield Signature(label, name_keywords, name, NAME)
        for version in versions.split():
            version_re, major = _version_pattern(version), version[0]
            full_name = f"{name}(?: {abbr}| as published by the free software foundation(?: either)?)? {version_re}"
            abbr_keywords = "|".join(
                f"{abbr}{suffix}" for suffix in ("", "v", "version", major, f"v{major}")
            )
            patterns = {
                name_keywords: f"{full_name}|(?=v){version_re} of the {name}",
                abbr_keywords: f"(?:gnu )?{abbr} ?{version_re}",
            }
            for keywords, pattern in patterns.items():
                yield Signature(f"{label}-{version}", keywords, pattern, VERSION)
                for scope, scope_keywords, scope_re in (
                    _VERSION_SCOPES if label in _WITH_LATER_VERSIONS else ()
                ):
                    scoped_pattern = f"(?:{pattern})(?: of the {_LICENSE})? {scope_re}"
                    yield Signature(
                        f"{label}-{version}-{scope}",
                        f"{keywords} {scope_keywords}",
                        scoped_pattern,
                        VERSION,
                    )


def _build_cc_signatures() -> Iterator[Signature]:
    for variant in _CC_VARIANTS:
        label = f"cc-{variant.replace(' ', '-')}"
        terms = " ".join(_CC_TERMS[term] for term in variant.split())
        patterns = {
            "cc": f"cc {variant}",
            "commons": f"creative commons {terms}",
            "creativecommons": f"creativecommons org licenses {variant}",
        }
        for keyword, pattern in patterns.items():
            yield Signature(label, keyword, pattern, NAME)
            for version in _CC_VERSIONS:
                yield Signature(
                    f"{label}-{version}",
                    keyword,
                    f"{pattern}(?: {_LICENSE})? {_version_pattern(version)}",
                    VERSION,
                )


SIGNATURES = (
    *BASE_PHRASES,
    *(Signature(*entry, WORDING) for entry in _LICENSE_WORDINGS),
    *_build_versioned_signatures(),
    *_build_cc_signatures(),
    *(Signature(*entry, NAME) for entry in _LICENSE_NAMES),
)
