"""Licence templates as ``(label, text)`` pairs. Square brackets mark the required key phrases."""

# Phrases that indicate a licence family, or the lack of a licence, anywhere in a document.
BASE_PHRASES = (
    ("cc-by", "[cc by]"),
    ("gpl", "[general public license]"),
    ("reserved", "[all rights reserved]"),
)

# Standard notices, opening clauses and SPDX tags of widely used licences.
NOTICES = (
    ("agpl", "under the terms of the [GNU Affero General Public License] as published"),
    ("agpl", "[SPDX-License-Identifier: AGPL]"),
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    ("bsd", "[SPDX-License-Identifier: BSD]"),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    ("cc-by", "licensed under a [Creative Commons Attribution] International License"),
    ("cc-by-nc", "Licensed under [CC BY-NC]"),
    (
        "cc-by-nc",
        "licensed under a [Creative Commons] [Attribution-NonCommercial] License",
    ),
    ("cc-by-nd", "Licensed under [CC BY-ND]"),
    (
        "cc-by-nd",
        "licensed under a [Creative Commons] [Attribution-NoDerivatives] License",
    ),
    ("cc-by-sa", "Licensed under [CC BY-SA]"),
    (
        "cc-by-sa",
        "licensed under a [Creative Commons] [Attribution-ShareAlike] License",
    ),
    ("cc0-1.0", "[CC0 1.0] Universal Public Domain Dedication"),
    ("epl", "made available under the terms of the [Eclipse Public License]"),
    ("gfdl", "under the terms of the [GNU Free Documentation License]"),
    ("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
    (
        "gpl-2.0",
        "redistribute it and/or modify it under the terms of the [GNU General Public License] as "
        "published by the Free Software Foundation; either [version 2] of the License",
    ),
    ("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    ("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
    (
        "gpl-3.0",
        "redistribute it and/or modify it under the terms of the [GNU General Public License] as "
        "published by the Free Software Foundation, either [version 3] of the License",
    ),
    ("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License] as published"),
    ("lgpl", "[SPDX-License-Identifier: LGPL]"),
    ("mit", "Released under the [MIT License]"),
    (
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), [to deal in the Software] '
        "without restriction",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    ("mpl-2.0", "[SPDX-License-Identifier: MPL-2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
