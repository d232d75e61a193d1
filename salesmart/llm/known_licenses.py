"""Default reference data for license scans, used when no custom table is provided."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import TEXT, build_schema
from salesmart.session import create_local_dataframe

KNOWN_SCHEMA = build_schema(license_id=TEXT, category=TEXT, text=TEXT)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category, followed by the names used in license notices.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "Unlicense"),
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "MIT": ("permissive", "MIT"),
    "ISC": ("permissive", "ISC"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause", "3-Clause BSD"),
    "Apache-2.0": (
        "permissive",
        "Apache 2.0",
        "Apache License 2.0",
        "Apache License, Version 2.0",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "MPL-2.0": ("copyleft", "MPL 2.0", "Mozilla Public License 2.0"),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
}

# Phrase fragments combined with a license name to generate one-line notices.
SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
VERBS = ("licensed under", "released under", "distributed under")
ARTICLES = ("", "the", "a")
NOUNS = ("", "license")

# Published text of the short licenses and the standard headers of the long ones.
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice
appear in all copies.\n{_ISC_DISCLAIMER}""",
    "BSD-2-Clause": f"{_BSD_GRANT}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"""{_BSD_GRANT}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
3 of the License, or (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either version
2 of the License, or (at your option) any later version.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Copies of a long license are often truncated at one of these markers, since no terms follow.
OPTIONAL_ENDINGS = (
    "END OF TERMS AND CONDITIONS",
    "APPENDIX: How to apply the Apache License",
    "How to Apply These Terms to Your New Programs",
    "For more information, please refer to",
)
# Once filled in, this placeholder becomes a copyright statement, which normalization strips.
COPYRIGHT_PLACEHOLDER = "Copyright [yyyy] [name of copyright owner]"


def load_full_texts() -> dict[str, str]:
    """Load the full texts of the long licenses from ``license_texts``, keyed by SPDX identifier."""
    license_files = files(__package__).joinpath("license_texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in license_files
    }


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id``, ``category`` and ``text`` for each text, header and notice variant."""
    rows, full_texts = [], load_full_texts()
    for license_id, (category, *names) in LICENSES.items():
        variants = [
            " ".join(parts)
            for parts in product(SUBJECTS, VERBS, ARTICLES, names, NOUNS)
        ]
        variants.append(f"SPDX-License-Identifier: {license_id}")
        if text := TEXTS.get(license_id):
            titles = product(ARTICLES[:2], names, ["License"], ["", f"({license_id})"])
            variants += [text, *(" ".join(title) + f"\n{text}" for title in titles)]
        if text := full_texts.get(license_id):
            truncated = (text.partition(ending)[0] for ending in OPTIONAL_ENDINGS)
            variants += sorted(
                {text, text.replace(COPYRIGHT_PLACEHOLDER, ""), *truncated}
            )
        rows += [(license_id, category, variant) for variant in variants]
    return create_local_dataframe(spark, rows, KNOWN_SCHEMA)
