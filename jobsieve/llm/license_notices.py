"""Common licence notice texts, used to train the licence classifier and confirm its predictions."""

# Sentence templates with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under the {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Names and aliases for each licence family.
LICENSE_NAMES = {
    "MIT": ("MIT", "MIT License", "Expat License"),
    "Apache": (
        "Apache-2.0",
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "New BSD License",
        "BSD-style license",
    ),
    "MPL": ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"),
    "GPL": (
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
        "GNU GPL",
        "GNU General Public License",
        "GNU General Public License, version 3",
    ),
    "LGPL": (
        "LGPL-2.1",
        "LGPL-3.0",
        "GNU LGPL",
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
    ),
    "AGPL": (
        "AGPL-3.0",
        "GNU AGPL",
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}

# Standalone excerpts from the licences and their standard headers.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Negative examples: fictitious licences outside every family, and ordinary sentences that share words with notices.
UNKNOWN_LICENSE_NAMES = (
    "Example License",
    "Example Public License, version 3",
    "Example Software License 2.0",
    "Example 4.0",
)
HARD_NEGATIVES = (
    "She studied at MIT for two years.",
    "Er kam mit dem Zug.",
    "The Apache web server was updated to version 2.0.",
    "The museum is open to the general public.",
    "You need a license to drive.",
    "All seats are reserved.",
    "They fought for the rights of all.",
    "Version 3.0 of the software was released.",
    "The engine has 250 cc.",
    "A gnu is an antelope.",
    "The tool also runs on BSD.",
    "Mozilla makes a browser.",
    "Creative work needs attribution.",
    "Permission was granted free of charge.",
    "The source code is available.",
    "This domain is not public.",
)

# Words too common to help identify a licence.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "be",
    "by",
    "for",
    "in",
    "is",
    "it",
    "no",
    "of",
    "or",
    "the",
    "this",
    "to",
    "with",
)


def standard_notices() -> dict[str, list[str]]:
    """Return the notices for each licence family: every name and template combination, plus its passages."""
    return {
        family: [
            *(
                template.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for template in NOTICE_TEMPLATES
            ),
            *LICENSE_PASSAGES.get(family, ()),
        ]
        for family in LICENSE_NAMES | LICENSE_PASSAGES
    }


def negative_examples() -> list[str]:
    """Return paragraphs that resemble notices but belong to no licence family."""
    return [
        *(
            template.format(name)
            for name in UNKNOWN_LICENSE_NAMES
            for template in NOTICE_TEMPLATES
        ),
        *HARD_NEGATIVES,
    ]
