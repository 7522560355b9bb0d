"""Public licence texts used to train the licence classifier and verify its predictions."""

# Common licence names and identifiers, by family.
NAMES = {
    "AGPL": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL-3.0-or-later",
    ),
    "Apache": ("Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"),
    "BSD": ("BSD 3-Clause License", "BSD License", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL v3",
        "GPL-3.0-or-later",
        "GPL-2.0-only",
    ),
    "ISC": ("ISC License", "ISC"),
    "LGPL": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPL-2.1-or-later",
    ),
    "MIT": ("MIT License", "MIT"),
    "MPL": ("Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Templates for common licence declarations, formatted with a licence name.
GRANTS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Text is available under a {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version."
)

# Boilerplate paragraphs from licence texts and file headers, by family.
NOTICES = {
    "AGPL": (_GNU_NOTICE.format("Affero "),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "GPL": (_GNU_NOTICE.format(""),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL": (_GNU_NOTICE.format("Lesser "),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior "
        "written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Examples for the unknown class: licences outside the listed families, and ordinary sentences
# that contain licence keywords.
OTHER_NAMES = (
    "Academic Free License, version 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, v. 2.0",
    "European Union Public License, version 1.2",
    "GNU Free Documentation License, version 1.3",
    "Open Database License",
    "Open Font License, Version 1.1",
    "Zlib",
)
NEGATIVE_EXAMPLES = (
    "You need a license to drive, and the terms are published by the county.",
    "The general public may use the library free of charge.",
    "Version 2.0 of the software was released under a new name.",
    "All seats are reserved, and all visitors have the same rights.",
    "They studied at MIT and later worked on creative writing.",
    "The Apache web server writes one file for each day.",
    "Permission to build was granted without conditions.",
    "This work is distributed among the authors, who may copy and modify the source.",
    "The commons were an open domain, dedicated to grazing.",
    "The shop is licensed to sell wine to any person of age.",
    "GNU tools and BSD systems differ in the form of their options.",
    "Copyright law is the subject of this international publication.",
)
