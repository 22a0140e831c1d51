"""Templates for detecting license notices, headers and texts in documents."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference ``text`` for a ``license``. Phrases in braces are required for a match."""

    license: str
    kind: str
    text: str


# SPDX identifiers of common licenses, mapped to the names used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "the GNU {Affero} General Public License, version {3}",
        "the {AGPLv3}",
    ],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache} {2}.0 License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "CC0-1.0": ["{CC0} 1.0"],
    "GFDL-1.3": ["the GNU {Free Documentation} License, Version {1.3}"],
    "GPL-2.0": ["the {GNU General} Public License, version {2}", "the {GPLv2}"],
    "GPL-3.0": ["the {GNU General} Public License, version {3}", "the {GPLv3}"],
    "ISC": ["the {ISC} License"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": [
        "the GNU {Lesser} General Public License, version {3}",
        "the {LGPLv3}",
    ],
    "MIT": ["the {MIT} License"],
    "MPL-2.0": ["the {Mozilla} Public License, v. {2}.0"],
    "Unlicense": ["the {Unlicense}"],
}

# Creative Commons license conditions, valid combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Excerpts from the license texts and their standard file headers.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
    to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial
    portions of the Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse or promote} products derived from this software without specific prior written
    permission."""
_UNLICENSE = """
    This is free and {unencumbered} software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""
_APACHE_HEADER = """
    Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If
    a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of
    the {%s} Public License as published by the Free Software Foundation, either version {%s} of
    the License, or (at your option) any later version."""


def _build_notice_templates() -> list[Template]:
    license_names = dict(_LICENSE_NAMES)
    for version in _CC_VERSIONS:
        for short_name in _CC_COMBINATIONS:
            full_name = "-".join(
                _CC_CONDITIONS[condition] for condition in short_name.split("-")
            )
            license_names[f"CC-{short_name}-{version}"] = [
                f"{{CC {short_name} {version}}}",
                f"a Creative Commons {{{full_name} {version}}}",
            ]
    return [
        Template(spdx_id, "notice", f"{prefix} {name}")
        for spdx_id, aliases in license_names.items()
        for name in aliases
        for prefix in _NOTICE_PREFIXES
    ]


STANDARD_TEMPLATES = (
    *_build_notice_templates(),
    Template("LicenseRef-All-Rights-Reserved", "notice", "{All rights reserved}"),
    Template("MIT", "text", _MIT),
    Template("ISC", "text", _ISC),
    Template("BSD-2-Clause", "text", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", "text", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    Template("Unlicense", "text", _UNLICENSE),
    Template("Apache-2.0", "header", _APACHE_HEADER),
    Template("MPL-2.0", "header", _MOZILLA_HEADER),
    Template("GPL-2.0", "header", _GNU_HEADER % ("GNU General", "2")),
    Template("GPL-3.0", "header", _GNU_HEADER % ("GNU General", "3")),
    Template("LGPL-2.1", "header", _GNU_HEADER % ("GNU Lesser General", "2.1")),
    Template("LGPL-3.0", "header", _GNU_HEADER % ("GNU Lesser General", "3")),
    Template("AGPL-3.0", "header", _GNU_HEADER % ("GNU Affero General", "3")),
)
