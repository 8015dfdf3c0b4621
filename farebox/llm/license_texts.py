"""Licence notices and short phrases that the scan looks for.

The notices are the publicly known standard wordings, and short sentences that
are made of each licence's names.  Several notices may share a label.
"""

from itertools import product

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = [
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""),
    ("mit", "Released under the MIT License."),
    ("apache", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License."""),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version. This program is distributed in the
        hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution."""),
    ("lgpl", """
        This library is free software; you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version."""),
    ("agpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version."""),
    ("mpl", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/."""),
    ("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("unlicense", """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means."""),
    ("zlib", """
        This software is provided 'as-is', without any express or implied warranty. In no event will
        the authors be held liable for any damages arising from the use of this software. Permission
        is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely"""),
    ("bsl", "Distributed under the Boost Software License, Version 1.0."),
    ("cc0", """
        To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work."""),
]

NAMES = {
    "mit": ["MIT License", "MIT"],
    "apache": ["Apache License", "Apache-2.0"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD 2-Clause License", "BSD 3-Clause License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "isc": ["ISC License", "ISC"],
    "epl": ["Eclipse Public License", "EPL-2.0"],
    "bsl": ["Boost Software License", "BSL-1.0"],
    "zlib": ["zlib License", "Zlib"],
    "unlicense": ["Unlicense"],
    "cc0": ["CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero"],
}
# A short identifier such as MIT can mean something else, so it needs more words around it.
NAME_SENTENCES = ["under the {}", "under the terms of the {}", "licensed under {}"]
IDENTIFIER_SENTENCES = ["under the {} license", "licensed under {}", "released under {}", "SPDX-License-Identifier: {}"]
NOTICES += [(label, sentence.format(name)) for label, names in NAMES.items() for name in names
            for sentence in (NAME_SENTENCES if " " in name else IDENTIFIER_SENTENCES)]

# Creative Commons licences are named by their terms, which are spelled in several ways.
TERMS = {"nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share Alike"],
         "nd": ["NoDerivatives", "NoDerivs", "No Derivative Works"]}
VERSIONS = ["4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic", "1.0 Generic"]
for terms in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
    label = "-".join(["cc-by", *terms])
    for spelled in product(*(TERMS[t] for t in terms)):
        NOTICES += [(label, f"Creative Commons {'-'.join(['Attribution', *spelled])} {version} License") for version in VERSIONS]
        NOTICES.append((label, f"Creative Commons {'-'.join(['Attribution', *spelled])} License"))
    NOTICES += [(label, f"{label} {version.split()[0]}") for version in VERSIONS]

# Words that tell licences apart: a notice with one of them counts only where the text has it too.
DISTINGUISHING = """
    mit apache gpl lgpl agpl lesser affero bsd mozilla mpl isc eclipse epl boost bsl zlib unlicense cc0 zero
    attribution by nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivative""".split()
