"""What licence notices look like: names, phrases that grant rights, and openings of licence texts."""

from __future__ import annotations

# How works name each licence family.
NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License", "Apache License",
               "Apache Software License", "Apache 2 license"],
    "BSD": ["BSD 3-Clause License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-2-Clause", "BSD License", "BSD-style license",
            "New BSD License", "modified BSD license"],
    "CC": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-SA-3.0", "CC BY-NC-ND 4.0", "CC0 1.0", "CC0-1.0",
           "Creative Commons Attribution 4.0 International License",
           "Creative Commons Attribution-ShareAlike License", "Creative Commons Attribution-NonCommercial 4.0 License",
           "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons license",
           "Creative Commons"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2 or later",
            "GNU General Public License", "GPLv3", "GPLv2", "GPL-3.0-or-later", "GPL-2.0-only", "GPL, version 3", "GNU GPL",
            "GPL license", "GNU Lesser General Public License", "LGPL-2.1", "LGPLv3",
            "GNU Affero General Public License", "AGPL-3.0"],
    "ISC": ["ISC License", "ISC", "ISC license terms"],
    "MIT": ["MIT License", "MIT", "MIT License (MIT)", "MIT-style license", "MIT licence"],
    "MPL": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0",
            "MPL 2.0"],
    "Unlicense": ["Unlicense", "The Unlicense", "Unlicense terms"],
}

# How licence texts without a name in them begin.
OPENINGS = {
    "Apache": ["You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

# Names that mean something else where no word around them speaks of a licence.
AMBIGUOUS = ["mit", "isc", "apache"]

GRANTS = ["Licensed under the {}", "Released under the {}", "This work is licensed under a {}", "Licensed under {}",
          "This project is licensed under the terms of the {}", "SPDX-License-Identifier: {}", "Published under {}",
          "Distributed under the {}", "Available under {}", "Shared under {}", "License: {}", "{}",
          "This program may be redistributed under the terms of the {}", "Text is available under the {}",
          "The code is covered by the {}", "subject to the terms of the {}", "use is governed by a {}",
          "The source is offered under the {}", "Dual-licensed under {}", "made available under the terms of the {}"]

DENIALS = ["This work is not licensed under the {}", "not released under the {}", "This is not available under {}",
           "was never licensed under the {}", "no longer distributed under the {}", "isn't licensed under the {}",
           "not published under {}", "no longer released under {}", "never made available under the {}",
           "cannot be licensed under {}", "not covered by the {}", "not distributed under the terms of the {}",
           "no longer licensed under a {}", "never released under a {}", "not shared under {}"]

# Shapes of names of licences that are in no family; the gaps take made-up words.
OTHER_NAMES = ["{} License", "{} Public License", "{} {} License 1.0", "{} Software License, Version 2", "{} Community License",
               "{} Open License", "{}-style license", "{} {} Public Licence"]

# Sentences about permits, rights and the public that declare no licence of the text.
ORDINARY = ["All rights reserved.", "Copyright of the author.", "They lost their driving license last week.",
            "A driver must carry a valid license at all times.", "The licence fee went up again this year.",
            "The bar got its liquor license under the new law.", "Every doctor here is licensed by the state.",
            "The license plate was covered in mud.", "Hunting without a license is an offence.",
            "The pilot renewed a flying license.", "The team took poetic licence with the story.",
            "A licensed electrician has to sign the form.", "Released under a new name this year.",
            "This work is the result of long research.", "Permission is required to copy this page.",
            "The general public was invited to the version 3 launch.", "The Apache helicopter landed at noon.",
            "Students of MIT built the robot.", "The Mozilla office moved.", "Creative work is common in this town.",
            "The club was licensed under the old rules of the council.", "The license of the taxi was revoked.",
            "Apply for a fishing license at the office.", "MIT published a study under a new editor.",
            "He renewed a hunting license and bought a boat.", "The teacher has a license to work abroad.",
            "She showed her license to the officer.", "Without a licence the shop had to close.",
            "The license costs forty euros a year.", "Software sales grew while license income fell.",
            "The pilot lost the license after the flight.", "They came to MIT with two bags.",
            "A license is needed to sell food at the market.", "The station broadcasts without a license.",
            "The nurse was licensed in another state.", "The Apache people lived in the mountains.",
            "Their marriage license was issued under the seal of the county."]
