"""Licence notice templates and hard negatives for training the licence classifier."""

# Standard short notices and distinctive sentences from the licence text, by licence family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an AS IS BASIS",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Distributed under the BSD 2-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution License",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Distributed under the terms of the Creative Commons Attribution License",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives License",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License.",
    ],
    "public-domain": [
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This work is in the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the"
        " publisher.",
    ],
}

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = [
    "The pilot was licensed under the old rules and must renew the license this year.",
    "The prisoner was released under the terms of an amnesty.",
    "They studied at MIT and later taught there.",
    "The Apache web server, version 2.0, was released in spring.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all human rights must be respected.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "This work is in progress, and this program is subject to change.",
    "The House of Commons debated a creative use of public funds.",
    "Permission to use the hall is granted provided that the conditions are met.",
    "You may obtain a copy of the report at the library.",
    "The domain name of the foundation was published by the international press.",
    "The source code of this software is distributed with its documentation files.",
    "Mozilla released version 3 of the browser, which also runs on BSD.",
    "The engine was enlarged to 900 cc by 4.0 millimetres of stroke.",
    "Ich komme mit dem Zug und fahre mit der Bahn.",
]
