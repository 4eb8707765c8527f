"""Training examples and reference templates for the license classifier."""

# Standard notices, opening sentences and common one-line declarations, keyed by license family.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "Licensed under the GNU General Public License, version 3",
        "Distributed under the GNU General Public License, version 2",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 3",
        "Released under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version 3",
        "Released under the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "Available under CC BY 3.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
        "Available under CC BY-SA 3.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Available under CC BY-NC-ND 3.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
        "Available under CC BY-ND 3.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
        "Dedicated to the public domain under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "No part of this publication may be reproduced or transmitted in any form without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "Proprietary and confidential",
        "All rights reserved",
    ),
}

# Synthetic sentences that share vocabulary with the notices but do not declare a license.
HARD_NEGATIVES = (
    "The driver had no license and was released under caution",
    "She is licensed to practise medicine under state law",
    "All seats are reserved, and ticket holders have no rights to a refund",
    "The general public has the right to a copy of this work",
    "Version 2.0 of the software was released in March",
    "Version 4.0 is available free of charge at the public library",
    "He studied at MIT and later worked for a software foundation",
    "The Apache server keeps its documentation files in this folder",
    "Human rights are protected under international law",
    "Permission was granted to the creative team by the House of Commons",
    "The program runs on BSD and GNU systems, and in Mozilla browsers",
    "Please cc the author by the 2nd, subject to the usual terms and conditions",
    "This domain is not open to the public",
    "Smoking is strictly prohibited, and all files are confidential",
)
