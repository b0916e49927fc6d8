"""Templates for common licences, keyed by SPDX identifier: short notices, titles, and the full text of short licences.

Double square brackets mark the words that identify a licence. A passage must contain them to match that licence.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.license_matching import MAX_TEMPLATE_CHARACTERS

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = """Redistribution and use in source and [[binary]] forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

_BSD_ADVERTISING = """All [[advertising]] materials mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by the copyright holder."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    [[endorse]] or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness
    for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for
    any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
    procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however
    caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, [[sublicense]], and/or [[sell]]
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """The Software is provided "as is", without warranty of any kind, express or implied, including but
    not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
    event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an
    action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or
    other dealings in the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for [[any purpose]] with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the author be liable
    for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,
    data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
    connection with the use or performance of this software."""

_BSD_CLAUSES = {2: "", 3: _BSD_ENDORSEMENT, 4: f"{_BSD_ADVERTISING} {_BSD_ENDORSEMENT}"}

# The name, version and date in the title of each GNU licence.
_GNU_LICENSES = {
    "GPL-1.0": ("[[GNU General]] Public License", "1", "February 1989"),
    "GPL-2.0": ("[[GNU General]] Public License", "2", "June 1991"),
    "GPL-3.0": ("[[GNU General]] Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("[[GNU Library]] General Public License", "2", "June 1991"),
    "LGPL-2.1": ("[[GNU Lesser]] General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("[[GNU Lesser]] General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("[[GNU Affero]] General Public License", "3", "19 November 2007"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = {
    "MIT": [
        "Released under the [[MIT License]].",
        "Licensed under the [[MIT]] License.",
        "[[MIT]] License",
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_DISCLAIMER}",
    ],
    "Apache-2.0": [
        "Licensed under the [[Apache]] License, Version [[2.0]].",
        "[[Apache]] License Version [[2.0]], January 2004 http://www.apache.org/licenses/",
        """Licensed under the [[Apache]] License, Version [[2.0]] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "ISC": [
        "Licensed under the [[ISC]] License.",
        _ISC_GRANT,
        f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
    ],
    "MPL-2.0": [
        "[[Mozilla]] Public License Version [[2.0]]",
        """This Source Code Form is subject to the terms of the [[Mozilla]] Public License, v. [[2.0]]. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        "This is free and [[unencumbered]] software released into the public domain."
    ],
    "CC0-1.0": [
        "Dedicated to the public domain under [[CC0]] 1.0 Universal.",
        "[[CC0]] 1.0 Universal",
    ],
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
    **{
        f"BSD-{count}-Clause": [
            f"Licensed under the [[BSD]] [[{count}-Clause]] License.",
            f"{_BSD_TERMS} {clauses}",
            f"{_BSD_TERMS} {clauses} {_BSD_DISCLAIMER}",
        ]
        for count, clauses in _BSD_CLAUSES.items()
    },
    **{
        identifier: [
            f"{name} [[Version {version}]], {date}",
            f"This work is licensed under the {name}, version [[{version}]].",
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
            as published by the Free Software Foundation, either [[version {version}]] of the License, or (at your
            option) any later version.""",
        ]
        for identifier, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": [
            f"Licensed under CC [[{terms} 4.0]].",
            f"This work is licensed under a Creative Commons [[{name} 4.0]] International License.",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
    },
}


def load_templates(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the built-in templates merged with the licence texts in ``folder``, one per ``<identifier>.txt`` file."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.txt")
    if (files.agg(F.sum("length")).first()[0] or 0) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The texts in {folder} have more than {MAX_TEMPLATE_CHARACTERS} bytes"
        )
    texts = files.select(
        F.regexp_extract("path", r"([^/]*)\.txt$", 1),
        text_or_empty(F.col("content").cast("string")),
    )
    return TEMPLATES | {
        name: [*TEMPLATES.get(name, ()), text] for name, text in sorted(texts.collect())
    }
