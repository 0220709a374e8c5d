"""Licence notice templates used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice. Matching ignores case and punctuation.

    Square brackets mark key phrases, each of which must appear verbatim in a matching text. Without
    brackets, the whole notice is a single key phrase.
    """

    label: str
    text: str

    @property
    def parts(self) -> list[str]:
        """The text split into segments, with the key phrases at odd indices."""
        return (
            self.text.replace("]", "[").split("[")
            if "[" in self.text
            else ["", self.text]
        )


# Phrases that are counted separately in every report.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Excerpts from the published licence texts and their recommended headers.
_PASSAGE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), [to deal in the Software without restriction], including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    LicenseTemplate(
        "apache-2",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.[apache.org/licenses/LICENSE-2.0]""",
    ),
    LicenseTemplate(
        "bsd",
        """[Redistribution and use in source and binary forms], with or without modification, [are permitted]
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer""",
    ),
    LicenseTemplate(
        "isc",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    LicenseTemplate(
        "zlib",
        """[Permission is granted to anyone to use this software] for any purpose, including commercial applications,
        and [to alter it and redistribute it freely], subject to the following restrictions""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released [into the public domain]",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate("mpl-2", "[Mozilla Public License] Version [2.0]"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The GNU licences: label, name and versions.
_GNU_FAMILIES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
_GNU_NOTICES = (
    "[{name}], [version {version}]",
    "{name} v{version}",
    "{label}v{version}",
    "[{name}] as published by the Free Software Foundation, either [version {version}] of the License",
)

# The Creative Commons licences: label and conditions.
_CREATIVE_COMMONS_CONDITIONS = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifiers and their labels.
_SPDX_IDENTIFIERS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *_PASSAGE_TEMPLATES,
    *(
        LicenseTemplate(
            f"{label}-{version}", notice.format(label=label, name=name, version=version)
        )
        for label, name, versions in _GNU_FAMILIES
        for version in versions
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(label, f"Creative Commons {conditions}")
        for label, conditions in _CREATIVE_COMMONS_CONDITIONS.items()
    ),
    *(
        LicenseTemplate(label, label)
        for label in _CREATIVE_COMMONS_CONDITIONS
        if label != "cc-by-nc"
    ),
    # Require a version so that plain CC BY does not match the prefix of a longer licence name.
    *(
        LicenseTemplate("cc-by", f"{name} {n}.0")
        for name in ("CC BY", "Creative Commons Attribution")
        for n in (2, 3, 4)
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {identifier}")
        for identifier, label in _SPDX_IDENTIFIERS.items()
    ),
)
