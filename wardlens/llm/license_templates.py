"""Phrases and templates for license detection. Matching ignores case and punctuation."""

# Phrases matched as consecutive words, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common license names and standard notices (excerpts and full text), mapped to their labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "Version 2.0 of the Apache License": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License": "apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License": "apache-2.0",
    "SPDX-License-Identifier: BSD Clause": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution License": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0-1.0",
    "GNU Free Documentation License": "gfdl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Licensed under the MIT License": "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software": "mit",
    "Mozilla Public License, v. 2.0": "mpl-2.0",
    "Mozilla Public License, Version 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
