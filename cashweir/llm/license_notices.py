"""Training data for the licence classifier."""

# Each licence family's title, common one-line notices, and distinctive sentences from its standard text.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Apache License",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "GPL": (
        "GNU General Public License",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Mozilla Public License",
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Sentences that share vocabulary with licence notices but grant none of these licences.
HARD_NEGATIVES = (
    "You need a valid license to drive.",
    "The restaurant is licensed and a table can be reserved.",
    "The new version was released to the general public.",
    "All people have the same human rights.",
    "All seats are reserved.",
    "She studied at MIT before her work on free software.",
    "The Apache server reads this file, and the Mozilla browser shows its source code.",
    "The gnu is a lesser known antelope.",
    "Creative work was debated in the House of Commons.",
    "The library is open to the public free of charge.",
    "Copyright law differs from one country to the next.",
    "Permission was granted to modify the building under the following conditions.",
    "The domain name is available, subject to the terms of the foundation.",
    "Please send a copy of the documentation, and cc the publisher.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under a custom license.",
    "This work is licensed under separate terms.",
    "SPDX-License-Identifier: Zlib",
)

# Words too common to help identify a licence. They are removed before n-grams are built.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "any",
    "are",
    "as",
    "at",
    "be",
    "by",
    "can",
    "for",
    "from",
    "in",
    "into",
    "is",
    "it",
    "may",
    "no",
    "not",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "was",
    "with",
    "you",
)
