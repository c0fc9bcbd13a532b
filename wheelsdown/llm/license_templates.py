"""Reference text for detecting common licenses: short notices, permission grants and file headers."""

# Keyed by SPDX identifier where one exists. Matching ignores case and punctuation.
LICENSE_TEMPLATES = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. Neither the "
        "name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL": ("GNU General Public License",),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}
