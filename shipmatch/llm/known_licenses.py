"""The default reference texts and notices for license scans.

``license_texts`` holds the full text of the short licenses and the standard headers of two long ones. One-sentence
notices are generated by combining every name of a license with every notice template.
"""

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")
# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
ALL_RIGHTS_RESERVED = "All rights reserved"

# Maps an unversioned SPDX identifier to its category, versions and the names used for it in prose.
LICENSE_FAMILIES = {
    "0BSD": ("permissive", [""], ["BSD Zero Clause", "Zero-Clause BSD"]),
    "AGPL": ("copyleft", ["3.0"], ["GNU Affero General Public", "GNU AGPL"]),
    "Apache": ("permissive", ["2.0"], ["Apache Software"]),
    "BSD-2-Clause": ("permissive", [""], ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", [""], ["3-Clause BSD", "New BSD"]),
    "CC-BY": ("permissive", ["3.0", "4.0"], ["Creative Commons Attribution"]),
    "CC-BY-NC": (
        "restricted",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial"],
    ),
    "CC-BY-NC-ND": (
        "restricted",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
    ),
    "CC-BY-NC-SA": (
        "restricted",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
    ),
    "CC-BY-ND": (
        "restricted",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NoDerivatives"],
    ),
    "CC-BY-SA": (
        "copyleft",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-ShareAlike"],
    ),
    "CC0": ("public_domain", ["1.0"], ["Creative Commons Zero"]),
    "GPL": ("copyleft", ["2.0", "3.0"], ["GNU General Public", "GNU GPL"]),
    "ISC": ("permissive", [""], []),
    "LGPL": ("copyleft", ["2.1", "3.0"], ["GNU Lesser General Public", "GNU LGPL"]),
    "MIT": ("permissive", [""], []),
    "MPL": ("copyleft", ["2.0"], ["Mozilla Public"]),
    "Unlicense": ("public_domain", [""], []),
    "Zlib": ("permissive", [""], []),
}
VERSIONED_NAME_TEMPLATES = (
    "{name} {version}",
    "{name} {version} License",
    "{name} {version} International License",
    "{name} v{version}",
    "{name} version {version}",
    "{name} License {version}",
    "{name} License v{version}",
    "{name} License, version {version}",
)
# The scan normalizes other phrasings, such as "This file is released under", to "Licensed under".
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Licensed under the terms of the {}",
    "License: {}",
)
# Only Creative Commons uses this phrasing. With spaces removed, "a GPL" would collide with "AGPL".
CREATIVE_COMMONS_NOTICE_TEMPLATE = "Licensed under a {}"


def _iter_titles(name: str, version: str) -> Iterator[str]:
    if not version:
        yield from (name, f"{name} License")
    for template, version_variant in product(
        VERSIONED_NAME_TEMPLATES, {version, version.removesuffix(".0")} - {""}
    ):
        yield template.format(name=name, version=version_variant)


def _iter_text_variants(spdx_id: str, names: list[str], version: str) -> Iterator[str]:
    titles = [title for name in names for title in _iter_titles(name, version)]
    templates = (
        (*NOTICE_TEMPLATES, CREATIVE_COMMONS_NOTICE_TEMPLATE)
        if spdx_id.startswith("CC")
        else NOTICE_TEMPLATES
    )
    yield from (
        template.format(title) for template, title in product(templates, titles)
    )
    yield from (
        f"SPDX-License-Identifier: {spdx_id}{suffix}"
        for suffix in ("", "-only", "-or-later")
    )
    if (path := LICENSE_TEXTS_DIR / f"{spdx_id}.txt").exists():
        body = path.read_text(encoding="utf-8")
        headings = (
            []
            if version
            else [
                *titles,
                f"The {spdx_id} License",
                f"The {spdx_id} License ({spdx_id})",
            ]
        )
        yield from (
            "\n".join(parts)
            for parts in product(["", *headings], ["", ALL_RIGHTS_RESERVED], [body])
        )


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per text variant, with its ``license``, ``category`` and ``text``."""
    rows = [("LicenseRef-All-Rights-Reserved", "proprietary", ALL_RIGHTS_RESERVED)]
    for family, (category, versions, names) in LICENSE_FAMILIES.items():
        for version in versions:
            spdx_id = f"{family}-{version}" if version else family
            rows += [
                (spdx_id, category, text)
                for text in _iter_text_variants(spdx_id, [family, *names], version)
            ]
    exploded = spark.range(1).select(
        explode(from_json(lit(json.dumps(rows)), "array<array<string>>")).alias("row")
    )
    return exploded.select(
        *(
            col("row")[index].alias(name)
            for index, name in enumerate(("license", "category", "text"))
        )
    )
