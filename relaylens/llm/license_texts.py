"""Reference texts for license detection. Matching ignores case and punctuation."""

# Phrases that identify a license wherever their words appear consecutively, mapped to labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of common licenses and sentences from their standard notices, mapped to labels.
LICENSE_TEMPLATES = {
    "under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files, to deal in the Software without restriction": "mit",
    "Apache License, Version 2": "apache-2",
    "SPDX-License-Identifier: Apache-2": "apache-2",
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
    " agreements": "apache-2",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "under the BSD License": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC0 1.0": "cc0",
    "All rights reserved": "all-rights-reserved",
}
