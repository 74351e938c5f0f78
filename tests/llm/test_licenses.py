import random
import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tillbook.llm.license_texts import (
    FULL_TEXTS,
    LONG_LICENSE_DIGESTS,
    NOTICES,
    iter_license_texts,
)
from tillbook.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    compute_license_digests,
    read_licenses,
    scan_licenses,
)

MIT = FULL_TEXTS["MIT"][1]
BSD = FULL_TEXTS["BSD-3-Clause"][1]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Debian's directory of published long license texts, and the file name for each license id.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0-Perl": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3.0": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}
requires_system_licenses = pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason=f"needs {SYSTEM_LICENSE_DIR}"
)


def read_system_licenses() -> list[tuple[str, str]]:
    """Return each long license in full and, if it has an appendix after its terms, without it."""
    licenses = []
    for license_id, filename in SYSTEM_LICENSE_FILES.items():
        terms, marker, appendix = (
            (SYSTEM_LICENSE_DIR / filename)
            .read_text()
            .partition("END OF TERMS AND CONDITIONS")
        )
        licenses += [
            (license_id, text)
            for text in dict.fromkeys([terms + marker + appendix, terms + marker])
        ]
    return licenses


def run_license_scan(spark, texts: list, licenses_df=None) -> list[tuple]:
    rows = values(
        scan_licenses(documents(spark, texts), licenses_df),
        "doc_id",
        "license",
        "licenses",
    )
    return [row[1:] for row in rows]


def test_detects_every_built_in_license_text(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert [
        full_match for full_match, _ in run_license_scan(spark, list(texts))
    ] == list(license_ids)


@requires_system_licenses
def test_stored_digests_match_published_texts(spark):
    licenses_df = spark.createDataFrame(
        read_system_licenses(), "license string, text string"
    )
    assert values(compute_license_digests(licenses_df)) == sorted(LONG_LICENSE_DIGESTS)


@requires_system_licenses
def test_long_license_matches_with_filled_placeholders_but_not_altered_terms(spark):
    apache, gpl = (
        (SYSTEM_LICENSE_DIR / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    # The copyright holder and the altered wording are fictitious.
    cases = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2021 Ada Example"
        ): "Apache-2.0",
        textwrap.indent(gpl.replace("https:", "http:").upper(), "// "): "GPL-3.0",
        apache.replace("irrevocable", "revocable"): None,
    }
    assert [
        full_match for full_match, _ in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictitious.
    cases = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2019 Ada Example\r\n\r\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill(MIT.upper(), 33), " * "): "MIT",
        "© Bo Ltd\n"
        + MIT.replace("sublicense", "sub-licence").replace(" and ", " & "): "MIT",
        f"Copyright 2001, Bo\nAll rights reserved.\n\n{BSD.replace('1.', '*')}": "BSD-3-Clause",
        BSD.replace("HOLDER OR", "OWNER OR").replace("2. ", "(b) "): "BSD-3-Clause",
        MIT.replace("without\nrestriction", "with restriction"): None,
        MIT + " Not for evil.": None,
    }
    assert [
        full_match for full_match, _ in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_matches_whole_lines_and_paragraphs_at_any_position(spark):
    notice = textwrap.indent(
        f"\n{NOTICES['GPL-3.0-or-later']}\n\n", "# ", lambda line: True
    )
    texts = [
        "words\n" * 100_000
        + "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        f"# A tool.\n{notice}import os",
        "A story.\nCopyright 2020 Bo\nAll rights reserved.",
        "Copyright 2020 Bo\nAll rights reserved.\nA story.",
        "It was never released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["GPL-3.0-or-later"]),
        (None, [ALL_RIGHTS_RESERVED]),
        (None, [ALL_RIGHTS_RESERVED]),
        (None, []),
    ]


def test_detects_license_on_same_line_as_copyright(spark):
    # The copyright holders are fictitious.
    cases = {
        f"Copyright (c) 2019 Ada. {' '.join(MIT.split())}": "MIT",
        "Copyright 2020 Bo. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Copyright 2020 Bo. Released under the MIT License.": "MIT",
        f"© Ada B. Example, Inc. and others. All rights reserved. {BSD}": "BSD-3-Clause",
        f"MIT License\n\nCopyright 2020 Bo Ltd. Some Town\n\n{MIT}": "MIT",
        "Copyright 2020 Bo. Never released under the MIT License.": None,
    }
    assert [
        full_match for full_match, _ in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_lookup_matches_brute_force(spark):
    def normalize(text: str) -> list[str]:
        text = re.sub(r"(?m)^\W*(copyright \d{4}.*|\d\. )", "", text.lower())
        for variant, standard in EQUIVALENT_SPELLINGS.items():
            text = text.replace(variant, standard)
        return re.findall(r"[^\W_]+", text)

    def perturb(text: str) -> str:
        transforms = [
            str.upper,
            lambda text: text,
            lambda text: text.replace(" ", " ,  "),
            lambda text: textwrap.indent(text, "# "),
            lambda text: f"Copyright 1999 Bo\n{text}",
            lambda text: text.replace("the", "this", 1),
        ]
        return rng.choice(transforms)(text)

    rng = random.Random(27)
    known_licenses = [(name, normalize(text)) for name, text in iter_license_texts()]
    sources = [text for _, text in iter_license_texts()] + [
        "Just a story.",
        "And\nmore of it.",
    ]
    texts = [
        "\n\n".join(map(perturb, rng.sample(sources, rng.randint(1, 3))))
        for _ in range(150)
    ]

    def match_licenses(*segments: str) -> list[str]:
        normalized = list(map(normalize, segments))
        return sorted({name for name, tokens in known_licenses if tokens in normalized})

    assert run_license_scan(spark, texts) == [
        (
            min(match_licenses(text), default=None),
            match_licenses(text, *text.split("\n"), *text.split("\n\n")),
        )
        for text in texts
    ]


def test_reads_licenses_from_directory_and_breaks_ties_by_id(spark, tmp_path):
    for name, text in {
        "B-1.0": "Share & enjoy.",
        "A-1.0": "share and\nenjoy",
        "C": "-",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licenses_df = read_licenses(spark, str(tmp_path))
    assert run_license_scan(spark, ["SHARE AND ENJOY!", ""], licenses_df) == [
        ("A-1.0", ["A-1.0"]),
        (None, []),
    ]
    assert run_license_scan(spark, [MIT], licenses_df.limit(0)) == [(None, [])]


def test_handles_edge_case_rows(spark):
    assert run_license_scan(spark, EDGE_CASE_TEXTS) == [(None, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert run_license_scan(spark, []) == []
    docs = documents(spark, [MIT] * 3, [1, 1, None], key=[0] * 3, license=[0] * 3)
    assert values(scan_licenses(docs), "doc_id", "license") == [
        (None, "MIT"),
        (1, "MIT"),
    ]
