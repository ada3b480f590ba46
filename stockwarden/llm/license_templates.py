"""Default licence texts and short notices used as templates by the licence scanner."""

from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text or notice. A match must contain every word bigram of the `required` phrase."""

    license_id: str
    text: str
    required: str = ""


# Names used for common licences in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
_NOTICE_PREFIXES = ("Licensed", "Released", "Distributed", "This work is licensed")


def read_templates(folder: str | Path) -> list[LicenseTemplate]:
    """Read one template from each `<license id>.txt` file in a local folder."""
    files = sorted(Path(folder).glob("*.txt"))
    return [
        LicenseTemplate(file.stem, file.read_text(encoding="utf-8")) for file in files
    ]


def builtin_templates() -> list[LicenseTemplate]:
    """Return templates for full short licences and file headers, one-line notices and SPDX tags."""
    notices = [
        LicenseTemplate(license_id, f"{prefix} under {name}", required=f"under {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]
    spdx_tags = [
        LicenseTemplate(
            license_id,
            f"SPDX-License-Identifier: {license_id}",
            f"Identifier: {license_id}",
        )
        for license_id in _LICENSE_NAMES
    ]
    rights_reserved = LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved"
    )
    return [
        *read_templates(Path(__file__).with_name("licenses")),
        *notices,
        *spdx_tags,
        rights_reserved,
    ]
