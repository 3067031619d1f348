import os

import pytest
from pyspark.sql import functions as F

from quarkflow.llm.license_scan import GRANTS, NAMES, SENTENCES, known_sentences, licences, scan_licences

MIT = """/* The MIT License (MIT)
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal in it.
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
 */"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
 * {}
THIS SOFTWARE IS PROVIDED "AS IS"."""

CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISE = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the organization.
"""
ENDORSE = """
{}. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
NOTICES = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
""",
    "BSD-2-Clause": CONDITIONS + DISCLAIMER,
    "BSD-3-Clause": CONDITIONS + ENDORSE.format(3) + DISCLAIMER,
    "BSD-4-Clause": CONDITIONS + ADVERTISE + ENDORSE.format(4) + DISCLAIMER,
    "GPL-2.0": GNU.format("program", ";", "", 2),
    "GPL-3.0": GNU.format("program", ":", "", 3),
    "LGPL": GNU.format("library", ";", "Lesser ", 2.1),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "CC-BY-4.0": """This work is licensed under the Creative Commons Attribution 4.0 International License.
To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a
letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.
""",
    "CC-BY-NC-SA-3.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
    "CC0-1.0": "This work is licensed under the CC0 1.0 Universal license.",
}


@pytest.mark.parametrize("name", NOTICES)
def test_names_standard_notices(name):
    text = NOTICES[name]
    assert licences(text) == ([name], [])
    assert licences("".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()) + "\nx = 1\n") == ([name], [])


def test_names_licences():
    assert licences("Some text.\nReleased under the MIT License.\nMore text.") == (["MIT"], [])
    assert licences("Licensed under the Apache License, Version 2.0.") == (["Apache-2.0"], [])
    assert licences("This work is licensed under the GNU General Public License, version 3.") == (["GPL-3.0"], [])
    assert licences("Licensed under CC BY-NC 4.0.") == (["CC-BY-NC-4.0"], [])
    assert licences("# SPDX-License-Identifier: MPL-2.0\n\nint x;") == (["MPL-2.0"], [])
    assert licences(MIT) == (["MIT"], [])


def test_rules_take_sentences_in_order():
    assert licences("This software is provided \"as is\".") == ([], ["as-is"])
    assert licences("The MIT License.") == ([], ["mit-title"])
    assert licences("Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.") == (["MIT", "CC-BY-NC-4.0"], [])


def test_leaves_other_texts_alone():
    for text in (None, "", "A licence to drive.", "He was released under the terms of the deal.", "license " * 5000):
        assert licences(text) == ([], [])


def test_scans_a_table(docs, texts, no_docs):
    assert docs.select(scan_licences(F.col("text")).alias("x")).where("size(x.licences) = 0").count() == len(texts)
    assert no_docs.select(scan_licences(F.col("text"))).count() == 0


def test_every_known_sentence_is_found_on_its_own():
    examples = {
        "mit-name": ["Released under the MIT License.", "This project is licensed under the terms of the MIT licence."],
        "mit-title": ["The MIT License (MIT)"],
        "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files to deal in it."],
        "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
        "as-is": ["This software is provided 'as is'.", "This software is provided by the authors ``as is'' and without warranty."],
        "apache-name": ["Available under the Apache License 2.0.", "The ASF licenses this file to you under the Apache License, Version 2.0."],
        "apache-comply": ["You may not use this file except in compliance with the License."],
        "apache-copy": ["You may obtain a copy of the License at example.org."],
        "gpl-name": ["Distributed under the GNU General Public License v2 or later."],
        "gpl-free": ["GNU Hello is free software: you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License."],
        "lgpl-name": ["Released under the GNU Lesser General Public License.", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
        "lgpl-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License."],
        "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
        "bsd-advertise": ["All advertising materials mentioning features or use of this software must display the following acknowledgment:"],
        "bsd-endorse": ["The name of the author may not be used to endorse or promote products derived from this software."],
        "mpl-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "cc-name": ["Released under CC BY 4.0.", "This text is available under CC BY-SA 4.0.", "Released under\nCreative\nCommons Attribution 3.0."],
        "cc-zero": ["Released under CC0.", "Released under CC 0 1.0.", "All data are available under Creative Commons Zero."],
        "spdx": ["SPDX-License-Identifier: MIT"],
        "reserved": ["All rights reserved."],
    }
    assert examples.keys() == SENTENCES.keys()
    for name, sentences in examples.items():
        for sentence in sentences:
            assert [found for found, _ in known_sentences(sentence)] == [name], sentence


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
def test_reserved_rights_do_not_count_beside_a_licence(name):
    assert licences("Copyright (c) 2019, The Authors. All rights reserved.\n\n" + NOTICES[name]) == ([name], [])
    assert licences("Copyright (c) 2019, The Authors. All rights reserved.") == (["All-Rights-Reserved"], [])


def test_reads_spdx_expressions():
    for line, names in {
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0-only WITH Classpath-exception-2.0"],
        "/* SPDX-License-Identifier: BSD-3-Clause AND (ISC OR Zlib) */\n\nint x;": ["BSD-3-Clause", "ISC", "Zlib"],
        "# SPDX-License-Identifier: MIT\nor = 1": ["MIT"],
    }.items():
        assert licences(line) == (names, []), line


def test_names_every_known_licence():
    seen = set()
    for licence, (names, versions) in NAMES.items():
        for v in versions:
            for name in names:
                full, title = licence.format(v), name.format(f"version {v}" if v else "").strip().title()
                if "licen" not in name:  # a short form, for sentences only
                    assert licences(f"This library is licensed under {name.format(v)}.") == ([full], [])
                    continue
                for text in (title, f"This library is licensed under the terms of the {title}.", f"# {title}\n#\n# x"):
                    assert licences(text) == ([full], []), text
                seen.add(full)
    assert len(seen) > 45
    for licence, grants in GRANTS.items():
        for grant in grants:
            assert licences(f"{grant.capitalize()}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\".") == ([licence], [])


def test_names_other_notices():
    gnu = GNU.format("program", ":", "Affero ", 3)
    for text, name in {
        gnu: "AGPL-3.0",
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.""": "ISC",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.\nThis license is copied below.": "OFL-1.1",
        """This program and the accompanying materials are made available under the
terms of the Eclipse Public License v. 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0.""": "EPL-2.0",
        """Permission is granted to copy, distribute and/or modify this document
under the terms of the GNU Free Documentation License, Version 1.3
or any later version published by the Free Software Foundation;
with no Invariant Sections.""": "GFDL-1.3",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License\n\nBy exercising": "CC-BY-SA-4.0",
    }.items():
        assert licences(text) == ([name], []), name
    assert licences("This file is not licensed under the Mozilla Public License 1.1.") == ([], [])


#: Full texts that Debian systems keep, and the licence each must give.
FULL_TEXTS = {
    "Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL", "LGPL-3": "LGPL",
    "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "GFDL-1.3": "GFDL-1.3", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_names_full_texts(name):
    path = f"/usr/share/common-licenses/{name}"
    if not os.path.exists(path):
        pytest.skip("this system keeps no licence texts")
    with open(path, encoding="utf-8") as text:
        assert licences(text.read())[0] == [FULL_TEXTS[name]]
