import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.llm.license_matching import LicenseMatcher
from pitwall.llm.license_templates import TEMPLATES, load_templates
from pitwall.llm.licenses import scan_licenses
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
)

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"

# Location of the full texts of common licenses on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")

# The authors and programs in these notices, and the Example license, are fictional.
MIT_LICENSE_TEXT = (
    f"MIT License\n\nCopyright (c) 2031 Ada Example\n\n{TEMPLATES['MIT'][-1]}"
)
BSD_LICENSE_TEXT = f"Copyright 2030 Example Works\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][-1]}"
GPL_HEADER = """/* Frobnicator, Copyright (C) 2029 Ada Example
 *
 * Frobnicator is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
SAMPLE_CODE = "\n".join(f"x{n} = f({n})" for n in range(400))
APACHE_NOTICE = "# The parser is licensed under the Apache License, Version 2.0; you may not use this file except so."
EXAMPLE_LICENSE = "\n\n".join(
    [
        "Example Licence 1.2",
        *(generate_text(n, 40) for n in range(6)),
        APACHE_NOTICE[:66],
    ]
)


def build_reference_cosine_scorer(templates):
    """Return a function that yields a passage's TF-IDF cosine similarity and shared term count per template."""

    def count_terms(text):
        words = re.findall(r"[0-9]+(?:\.[0-9]+)?|[^\W\d_]+", text.lower())
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    def compute_unit_vector(text):
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 0.5)
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def score_passage(text):
        passage_vector = compute_unit_vector(text)
        for template_vector in template_vectors:
            shared_terms = passage_vector.keys() & template_vector.keys()
            yield round(
                sum(
                    passage_vector[term] * template_vector[term]
                    for term in shared_terms
                ),
                9,
            ), len(shared_terms)

    template_texts = [text for name in templates for text in templates[name]]
    doc_freq = Counter(term for text in template_texts for term in count_terms(text))
    idf = {
        term: math.log1p(len(template_texts) / count) / math.log1p(len(template_texts))
        for term, count in doc_freq.items()
    }
    template_vectors = list(map(compute_unit_vector, template_texts))
    return score_passage


def detect_file_licenses(spark, files, **scan_options):
    """Return the detected license for each (path, text) pair, placing each file in a separate repository."""
    files_df = create_small_dataframe(
        spark, [(n, f"repo{n}", *file) for n, file in enumerate(files)], FILES_SCHEMA
    )
    return [
        row.license
        for row in scan_licenses(files_df, **scan_options).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 0.9])
def test_prefilters_keep_passages_that_meet_similarity_threshold(spark, min_similarity):
    # Build template fragments with synthetic words inserted as noise.
    rng, texts = random.Random(1), []
    templates = {
        name: [re.sub(r"\[\[|\]\]", "", text) for text in TEMPLATES[name]]
        for name in TEMPLATES
    }
    for seed in range(600):
        words = rng.choice(rng.choice(list(templates.values()))).lower().split()
        words = words[rng.randrange(len(words)) // 2 :] * rng.randint(1, 3)
        for filler in generate_text(seed, rng.randint(0, len(words)) // 2).split():
            words.insert(rng.randint(0, len(words)), filler)
        words.insert(rng.randint(0, len(words)), "\n")
        texts.append(" ".join(words))
    reference_scores = [
        list(scores) for scores in map(build_reference_cosine_scorer(templates), texts)
    ]
    expected = {
        n: max(scores)[0]
        for n, scores in enumerate(reference_scores)
        if max(scores)[0] >= min_similarity
    }

    passages_df = create_small_dataframe(
        spark, enumerate(texts), "key int, passage string"
    ).repartition(4)
    matcher = LicenseMatcher(templates, min_similarity, passages_df.select("passage"))
    assert dict(
        matcher.best_matches(passages_df).select("key", "similarity").collect()
    ) == pytest.approx(expected)
    bound_filter_keys, term_filter_keys = (
        {row.key for row in passages_df.filter(prefilter(F.col("passage"))).collect()}
        for prefilter in (matcher.is_within_reach, matcher.has_telling_term)
    )
    assert len(expected) > 10 and expected.keys() <= bound_filter_keys
    assert {
        n
        for n in expected
        for cosine, n_terms in reference_scores[n]
        if cosine >= min_similarity and n_terms > 1
    } <= term_filter_keys


def test_detects_notices_anywhere_in_text(spark):
    notices_without_license_keyword = [
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("Text is available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ]
    multi_paragraph_notice = (
        "Creative\n\nCommons\n\nAttribution\n\nShareAlike\n\n4.0\n\nInternational"
    )
    cases = [
        *notices_without_license_keyword,
        *(
            (f"{generate_text(1, 80)}\n{notice}\n{generate_text(2, 80)}", name)
            for notice, name in notices_without_license_keyword
        ),
        (
            multi_paragraph_notice.replace("\n\n", f"\n\n{generate_text(3, 80)}\n\n"),
            "CC-BY-SA-4.0",
        ),
        (
            f"{multi_paragraph_notice}\n\n{generate_text(4, 80)}\n\nif one file was not written, use any other source code",
            "CC-BY-SA-4.0",
        ),
        (MIT_LICENSE_TEXT, "MIT"),
        (BSD_LICENSE_TEXT, "BSD-3-Clause"),
        (BSD_LICENSE_TEXT.replace(". ", ".\n\n"), "BSD-3-Clause"),
        (TEMPLATES["BSD-2-Clause"][-1], "BSD-2-Clause"),
        (GPL_HEADER, "GPL-2.0"),
        (
            GPL_HEADER.replace("version 2", "version 3").replace("GNU", "GNU Affero"),
            "AGPL-3.0",
        ),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
        (
            f"{LONG_TEXT}\nThis photo is licensed under CC BY-NC-SA 4.0",
            "CC-BY-NC-SA-4.0",
        ),
        (
            f"{generate_text(1, 50)}\nAll Rights Reserved\n{generate_text(2, 50)}",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "They lost their driving license under the bridge, without permission to look for it.",
            None,
        ),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    assert detect_file_licenses(spark, [("file", text) for text, _ in cases]) == [
        name for _, name in cases
    ]


def test_first_license_grant_takes_precedence_and_unknown_licenses_are_not_guessed(
    spark,
):
    cases = [
        (
            "a.py",
            "# Copyright 2031 Example Works. All rights reserved.\n# SPDX-License-Identifier: MIT",
            "MIT",
        ),
        (
            "b.cs",
            "// (c) Example Works. All rights reserved. Licensed under the MIT License. See the root.",
            "MIT",
        ),
        (
            "c.py",
            f"# SPDX-License-Identifier: GPL-3.0\n{SAMPLE_CODE}\n{APACHE_NOTICE}",
            "GPL-3.0",
        ),
        (
            "d.py",
            f"# Released under the MIT License.\n\n{SAMPLE_CODE}\n\n{TEMPLATES['Apache-2.0'][-1]}",
            "MIT",
        ),
        (
            "e.c",
            f"{GPL_HEADER}\n\n{SAMPLE_CODE}\n\n# SPDX-License-Identifier: MIT",
            "GPL-2.0",
        ),
        ("f.js", "// SPDX-License-Identifier: SSPL-1.0", "SSPL-1.0"),
        (
            "g.html",
            "<!--SPDX-License-Identifier: (MIT OR GPL-2.0+)-->",
            "(MIT OR GPL-2.0+)",
        ),
        ("h.java", "Licensed under the Apache License, Version 1.1.", "unknown"),
        ("i.md", "Licensed under CC BY-NC 3.0", "unknown"),
        ("cv.txt", "Ada Example\nEducation\nMIT\n2027 to 2031", None),
        ("brief.txt", "Mit.", None),
        ("note.txt", "mit license", "MIT"),
        ("LICENSE", "Mit.", "MIT"),
        (
            "LICENSE",
            "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n1. Definitions.",
            "unknown",
        ),
        ("LICENSE", EXAMPLE_LICENSE, "unknown"),
        ("LICENSE", None, "unknown"),
        ("license.py", SAMPLE_CODE, None),
    ]
    assert detect_file_licenses(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system has no licence texts"
)
def test_detects_full_license_texts(spark, tmp_path):
    expected = {
        "Apache-2.0": "Apache-2.0",
        "Artistic": "unknown",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GFDL-1.3": "unknown",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-2.1": "LGPL-2.1",
        "LGPL-3": "LGPL-3.0",
        "MPL-1.1": "unknown",
        "MPL-2.0": "MPL-2.0",
    }
    files = [("COPYING", (SYSTEM_LICENSES_DIR / name).read_text()) for name in expected]
    assert dict(zip(expected, detect_file_licenses(spark, files))) == expected
    (tmp_path / "Artistic-1.0-Perl.txt").write_text(
        (SYSTEM_LICENSES_DIR / "Artistic").read_text()
    )
    actual = detect_file_licenses(
        spark, files, templates=load_templates(spark, str(tmp_path))
    )
    assert dict(zip(expected, actual)) == expected | {"Artistic": "Artistic-1.0-Perl"}


def test_files_inherit_license_from_nearest_ancestor_directory(spark):
    cases = [
        ("a", "LICENSE", MIT_LICENSE_TEXT, "MIT", "LICENSE", "own"),
        (
            "a",
            "LICENSE-THIRD-PARTY",
            "see below",
            "unknown",
            "LICENSE-THIRD-PARTY",
            "own",
        ),
        ("a", "main.c", "", "MIT", "LICENSE", "inherited"),
        ("a", None, None, "MIT", "LICENSE", "inherited"),
        (
            "a",
            "db.js",
            "// SPDX-License-Identifier: SSPL-1.0",
            "SSPL-1.0",
            "db.js",
            "own",
        ),
        (
            "a",
            "lib/COPYING.txt",
            BSD_LICENSE_TEXT,
            "BSD-3-Clause",
            "lib/COPYING.txt",
            "own",
        ),
        *[
            (
                "a",
                "/lib//deep/er/x.c",
                "x",
                "BSD-3-Clause",
                "lib/COPYING.txt",
                "inherited",
            )
        ]
        * 2,
        ("a", "lib/deep/own.c", GPL_HEADER, "GPL-2.0", "lib/deep/own.c", "own"),
        ("a", "doc/COPYING", EXAMPLE_LICENSE, "unknown", "doc/COPYING", "own"),
        ("a", "doc/manual.txt", "z", "unknown", "doc/COPYING", "inherited"),
        ("a", "library/y.c", "y", "MIT", "LICENSE", "inherited"),
        ("b", "lib/x.c", "x", None, None, "none"),
        (None, "t/LICENSE-A", MIT_LICENSE_TEXT, "MIT", "t/LICENSE-A", "own"),
        (None, "t/LICENSE-B", MIT_LICENSE_TEXT, "MIT", "t/LICENSE-B", "own"),
        (None, "t/z.c", "z", "MIT", "t/LICENSE-B", "inherited"),
        (None, "z.c", "z", None, None, "none"),
    ]
    files_df = create_small_dataframe(
        spark, [(None, *case[:3]) for case in cases], FILES_SCHEMA
    )
    files_df = add_conflicting_columns(files_df, "license", "folder", "row", "tag")
    actual = (
        scan_licenses(files_df)
        .select("repository", "path", "license", "found_in", "basis")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*case[:2], *case[3:]) for case in cases
    )
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {
        "Red": ["license to paint it red red"],
        "Blue": ["license to dye it blue"],
    }
    text = "A license to paint it red"
    actual = scan_licenses(
        create_small_dataframe(spark, [(1, "r", "f", text)], FILES_SCHEMA), templates
    ).first()
    assert (actual.license, actual.similarity) == (
        "Red",
        pytest.approx(max(build_reference_cosine_scorer(templates)(text))[0]),
    )
