"""Templates for public licences and their standard notices, keyed by SPDX identifier.

Long licence texts are stored verbatim in ``license_texts``. They are used only for detection and do not
define this library's licence. See :mod:`license_scan` for the ``<<placeholder>>`` and ``[[key term]]`` markup.
"""

from importlib.resources import files

_FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=str)
}
# AGPL-3.0 is nearly identical to GPL-3.0, so derive it by replacing the name and date.
_FULL_TEXTS["AGPL-3.0"] = (
    _FULL_TEXTS["GPL-3.0"]
    .replace("GNU GENERAL", "[[GNU Affero General]]")
    .replace("29 June", "19 November")
)

_BSD_HOLDER = "Copyright (c) <<holder>> All rights reserved."

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ADVERTISING = """
[[All advertising materials]] mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by <<holder>>
"""

_BSD_NO_ENDORSEMENT = """
Neither the name of <<holder>> nor the names of its contributors may be used to [[endorse or promote]]
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<holder>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL <<holder>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_CLAUSES = {
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} 3. {_BSD_NO_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_NO_ENDORSEMENT}",
}

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the [[above copyright notice]] and this permission notice appear in all copies.
"""

_ZLIB_GRANT = """
Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software.
"""

_PYTHON_PREAMBLE = """
[[PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2]]
1. This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual or
Organization ("Licensee") accessing and otherwise using this software ("Python") in source or binary form and
its associated documentation.
"""

_APACHE_HEADER = """
Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at <<address>>
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License.
"""

_GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the [[{name}]]"
_GNU_HEADERS = (
    _GNU_GRANT
    + " as published by the Free Software Foundation, either [[version {version}]] of the License",
    _GNU_GRANT + " [[version {version}]] as published by the Free Software Foundation",
)
_DOCUMENTATION_HEADERS = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " [[{name}, Version {version}]]",
)
_MOZILLA_HEADERS = (
    "This Source Code Form is subject to the terms of the [[{name}, v. {version}]]",
    "The contents of this file are subject to the [[{name} Version {version}]]",
)

# (SPDX prefix, full name, versions, header templates) for each versioned licence.
_LICENSE_FAMILIES = (
    ("AGPL", "GNU Affero General Public License", ["3.0"], _GNU_HEADERS),
    ("Apache", "Apache License", ["1.1", "2.0"], ()),
    ("Artistic", "Artistic License", ["1.0", "2.0"], ()),
    ("BSL", "Boost Software License", ["1.0"], ()),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"], ()),
    (
        "GFDL",
        "GNU Free Documentation License",
        ["1.1", "1.2", "1.3"],
        _DOCUMENTATION_HEADERS,
    ),
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"], _GNU_HEADERS),
    ("LGPL", "GNU Library General Public License", ["2.0"], _GNU_HEADERS),
    ("LGPL", "GNU Lesser General Public License", ["2.0", "2.1", "3.0"], _GNU_HEADERS),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"], _MOZILLA_HEADERS),
)

_LICENSE_STATEMENT_PREFIXES = (
    "Licensed under the",
    "Released under the",
    "Distributed under the",
    "under the terms of the",
)

# (SPDX identifier, name used in licence statements) pairs.
_LICENSE_NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("GPL", "GNU General Public License"),
    *(
        (f"{spdx_prefix}-{v}", f"{name}, version {v}")
        for spdx_prefix, name, versions, _ in _LICENSE_FAMILIES
        for v in versions
    ),
)

# Creative Commons abbreviations and their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_LICENSE_TEXTS = (
    *_FULL_TEXTS.items(),
    *_BSD_CLAUSES.items(),
    *(
        (spdx, _BSD_HOLDER + clauses + _BSD_DISCLAIMER)
        for spdx, clauses in _BSD_CLAUSES.items()
    ),
    ("MIT", MIT_TEXT),
    ("ISC", _ISC_GRANT),
    ("Zlib", _ZLIB_GRANT),
    ("PSF-2.0", _PYTHON_PREAMBLE),
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"{prefix} [[{name}]]")
        for spdx, name in _LICENSE_NAMES
        for prefix in _LICENSE_STATEMENT_PREFIXES
    ),
    *(
        (f"{spdx_prefix}-{version}", header.format(name=name, version=version))
        for spdx_prefix, name, versions, headers in _LICENSE_FAMILIES
        for version in versions
        for header in headers
    ),
    *(
        (f"CC-{abbreviation}-{version}", template)
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for template in (
            f"Licensed under [[CC {abbreviation} {version}]]",
            f"[[Creative Commons {full_name} {version}]]",
        )
    ),
)

_SPDX_TAGS = (
    "SPDX-License-[[Identifier: {}]]",
    "SPDX-License-Identifier: <<others>> [[OR {}]]",
    "SPDX-License-Identifier: <<others>> [[AND {}]]",
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_TEXTS,
    *(
        (spdx, tag.format(spdx))
        for spdx in (*dict(_LICENSE_TEXTS), "0BSD", "MIT-0")
        for tag in _SPDX_TAGS
    ),
    ("All-Rights-Reserved", "All rights reserved"),
)
