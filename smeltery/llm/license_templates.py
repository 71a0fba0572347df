"""Reference license texts and notices used as templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A license text variant. Braces mark required phrases that must match exactly; the first seeds the search."""

    license: str
    category: str
    text: str


# Creative Commons license code -> (category, full name), followed by the supported versions.
_CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _cc_name_variants(code: str, name: str, version: str) -> tuple[str, ...]:
    if version != "4.0":
        name = name.replace("NoDerivatives", "NoDerivs")
    url = f"{{creativecommons.org/licenses/{code}/{version}}}"
    return f"{{CC {code} {version}}}", f"a {{Creative Commons {name} {version}}}", url


# SPDX identifier -> (category, *aliases used in short notices).
_LICENSES = {
    "CC0-1.0": ("public-domain", "{CC0}", "{Creative Commons Zero}"),
    "Unlicense": ("public-domain", "the {Unlicense}"),
    "MIT": ("permissive", "the {MIT} License"),
    "ISC": ("permissive", "the {ISC} License"),
    "BSD-2-Clause": (
        "permissive",
        "the {BSD 2-Clause} License",
        "the {2-Clause BSD} License",
    ),
    "BSD-3-Clause": (
        "permissive",
        "the {BSD 3-Clause} License",
        "the {3-Clause BSD} License",
    ),
    "Apache-2.0": (
        "permissive",
        "the {Apache} License, Version {2.0}",
        "the {Apache 2.0} License",
    ),
    "BSL-1.0": ("permissive", "the {Boost Software License}, Version {1.0}"),
    "EPL-2.0": ("copyleft", "the {Eclipse Public License} {2.0}"),
    "GFDL-1.3": ("copyleft", "the {GNU Free Documentation License}, Version {1.3}"),
    "MPL-2.0": ("copyleft", "the {Mozilla Public License}, version {2.0}"),
    "GPL-2.0": (
        "copyleft",
        "the {GNU General Public License}, version {2}",
        "the {GPLv2}",
        "the {GPL v2}",
    ),
    "GPL-3.0": (
        "copyleft",
        "the {GNU General Public License}, version {3}",
        "the {GPLv3}",
        "the {GPL v3}",
    ),
    "LGPL-2.1": ("copyleft", "the {GNU Lesser General Public License}, version {2.1}"),
    "LGPL-3.0": (
        "copyleft",
        "the {GNU Lesser General Public License}, version {3}",
        "the {LGPLv3}",
    ),
    "AGPL-3.0": (
        "copyleft",
        "the {GNU Affero General Public License}, version {3}",
        "the {AGPLv3}",
    ),
    **{
        f"CC-{code}-{version}": (category, *_cc_name_variants(code, name, version))
        for code, (category, name) in _CC_LICENSES.items()
        for version in _CC_VERSIONS
    },
}

_BSD_GRANT = """{Redistribution and use} in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse or promote} products derived from this software without specific prior written permission."""


def _gnu_header(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        {{GNU {name} Public License}} as published by the Free Software Foundation, either {{version {version}}} of
        the License, or (at your option) any later version."""


# Each license's grant clause, or the file header recommended by its steward.
_GRANTS = {
    "Unlicense": """This is {free and unencumbered software} released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "MIT": """Permission is {hereby granted}, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee}
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_ENDORSEMENT}",
    "Apache-2.0": """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _gnu_header("General", "2"),
    "GPL-3.0": _gnu_header("General", "3"),
    "LGPL-2.1": _gnu_header("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_header("Lesser General", "3"),
    "AGPL-3.0": _gnu_header("Affero General", "3"),
}

# Preambles of licenses whose full text is often copied without the recommended header.
_LICENSE_PREAMBLES = {
    "Apache-2.0": """{Apache License} Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS
        FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use,
        reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
    "LGPL-3.0": """This version of the {GNU Lesser General Public License} incorporates the terms and conditions of
        {version 3} of the GNU General Public License, supplemented by the additional permissions listed below.""",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx, _LICENSES[spdx][0], text)
        for spdx, text in (*_GRANTS.items(), *_LICENSE_PREAMBLES.items())
    ),
    *(
        LicenseTemplate(spdx, category, f"{{SPDX-License-Identifier: {spdx}}}")
        for spdx, (category, *_) in _LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx, category, f"{verb} {{under}} {name}")
        for spdx, (category, *names) in _LICENSES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed", "Available")
    ),
    LicenseTemplate("All-Rights-Reserved", "reserved", "{All rights reserved}"),
)
