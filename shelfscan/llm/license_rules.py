"""Signature rules for licences, written over normalised text.

Normalised text has lower-case words joined by single spaces, so "GPL-3.0+" reads
``gpl 3 0`` and an address reads ``creativecommons org licenses by 4 0``. A line
``[keyword]`` opens a section, whose rules are only tried on texts with that keyword.
A rule is a priority, a label and a regular expression that begins and ends at words:
3 for the wording of a licence itself or a machine-readable tag, 2 for a licence named
exactly, 1 for a licence named loosely.
"""

SIGNATURES = r"""
[permission]
3 mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
3 mit the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
3 mit-0 permission is hereby granted free of charge to any person obtaining a copy of this software .{0,400}?to do so the software is provided as is
3 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
3 isc permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that
3 0bsd permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
3 hpnd permission to use copy modify and distribute this software and its documentation for any purpose (?:and without fee )?is hereby granted
3 ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software
3 bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
3 ncsa permission is hereby granted free of charge .{0,200}?to deal with the software without restriction
3 zlib permission is granted to anyone to use this software for any purpose including commercial applications and to alter it
3 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
3 postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
3 x11 except as contained in this notice the name of .{1,80}? shall not be used in advertising .{0,200}?without prior written (?:authorization|permission)

[redistribution]
3 bsd redistribution and use in source and binary forms with or without modification are permitted
3 bsd redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
3 bsd redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
3 bsd-4-clause redistribution and use in source and binary forms .{0,900}?all advertising materials mentioning features or use of this software
3 bsd-3-clause redistribution and use in source and binary forms .{0,900}?neither the name of .{1,120}? (?:may|nor) .{0,120}?endorse or promote products
3 apache-1.1 redistribution and use in source and binary forms .{0,1200}?this product includes software developed by the apache software foundation

[endorse]
3 bsd-3-clause neither the name of .{1,120}? nor the names of (?:its|any|the) contributors may be used to endorse or promote products

[spdx]
3 mit spdx license identifier mit
3 isc spdx license identifier isc
3 zlib spdx license identifier zlib
3 unlicense spdx license identifier unlicense
3 wtfpl spdx license identifier wtfpl
3 0bsd spdx license identifier 0bsd
3 cc0-1.0 spdx license identifier cc0 1 0
3 apache-2.0 spdx license identifier apache 2 0
3 bsd-2-clause spdx license identifier bsd 2 clause
3 bsd-3-clause spdx license identifier bsd 3 clause
3 gpl-1.0 spdx license identifier gpl 1 0(?: only| or later)?
3 gpl-2.0 spdx license identifier gpl 2 0(?: only| or later)?
3 gpl-3.0 spdx license identifier gpl 3 0(?: only| or later)?
3 lgpl-2.0 spdx license identifier lgpl 2 0(?: only| or later)?
3 lgpl-2.1 spdx license identifier lgpl 2 1(?: only| or later)?
3 lgpl-3.0 spdx license identifier lgpl 3 0(?: only| or later)?
3 agpl-3.0 spdx license identifier agpl 3 0(?: only| or later)?
3 mpl-1.1 spdx license identifier mpl 1 1
3 mpl-2.0 spdx license identifier mpl 2 0
3 epl-1.0 spdx license identifier epl 1 0
3 epl-2.0 spdx license identifier epl 2 0
3 eupl-1.2 spdx license identifier eupl 1 2
3 bsl-1.0 spdx license identifier bsl 1 0
3 cc-by-4.0 spdx license identifier cc by 4 0
3 cc-by-sa-4.0 spdx license identifier cc by sa 4 0

[general public]
2 gpl-1.0 gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?1(?: 0)?
2 gpl-2.0 gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2(?: 0)?(?: or (?:at your option )?any later version| or later)?
2 gpl-3.0 gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?(?: or (?:at your option )?any later version| or later)?
2 gpl-2.0 (?:version|v) ?2(?: 0)? of the (?:gnu )?general public license
2 gpl-3.0 (?:version|v) ?3(?: 0)? of the (?:gnu )?general public license
1 gpl gnu general public licen[cs]e
2 lgpl-2.0 gnu (?:lesser|library) general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2(?: 0)?
2 lgpl-2.1 gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2 1
2 lgpl-3.0 gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?
1 lgpl gnu (?:lesser|library) general public licen[cs]e
2 agpl-3.0 gnu affero general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?
2 agpl-1.0 affero general public license (?:version|v) ?1(?: 0)?
1 agpl affero general public licen[cs]e
3 gpl this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
3 lgpl this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
3 agpl this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license
3 gpl you should have received a copy of the gnu general public license along with
3 lgpl you should have received a copy of the gnu lesser general public license along with
3 agpl you should have received a copy of the gnu affero general public license along with

[gpl]
2 gpl-2.0 (?:gnu )?gpl (?:version |v ?)?2(?: 0)?(?: only| or later)?
2 gpl-3.0 (?:gnu )?gpl (?:version |v ?)?3(?: 0)?(?: only| or later)?
2 gpl-2.0 (?:gnu )?gplv2
2 gpl-3.0 (?:gnu )?gplv3
2 lgpl-2.1 (?:gnu )?lgpl (?:version |v ?)?2 1(?: only| or later)?
2 lgpl-3.0 (?:gnu )?lgpl (?:version |v ?)?3(?: 0)?(?: only| or later)?
2 lgpl-3.0 (?:gnu )?lgplv3
2 lgpl-2.1 (?:gnu )?lgplv2 1
2 agpl-3.0 (?:gnu )?agpl (?:version |v ?)?3(?: 0)?(?: only| or later)?
2 agpl-3.0 (?:gnu )?agplv3
1 gpl (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl
1 lgpl (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?(?:gnu )?lgpl
1 agpl (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?(?:gnu )?agpl
3 gpl-2.0 gnu org licenses (?:old licenses )?gpl 2 0
3 gpl-3.0 gnu org licenses gpl 3 0
3 lgpl-2.1 gnu org licenses (?:old licenses )?lgpl 2 1
3 lgpl-3.0 gnu org licenses lgpl 3 0
3 agpl-3.0 gnu org licenses agpl 3 0

[free documentation]
2 gfdl-1.1 gnu free documentation license (?:version|v) ?1 1
2 gfdl-1.2 gnu free documentation license (?:version|v) ?1 2
2 gfdl-1.3 gnu free documentation license (?:version|v) ?1 3
1 gfdl gnu free documentation licen[cs]e

[apache]
2 apache-1.0 apache (?:software )?license (?:version |v ?)?1 0
2 apache-1.1 apache (?:software )?license (?:version |v ?)?1 1
2 apache-2.0 apache (?:software )?license (?:version |v ?)?2(?: 0)?
2 apache-2.0 apache 2(?: 0)? licen[cs]e
1 apache apache (?:software )?licen[cs]e
3 apache-2.0 apache org licenses license 2 0
3 apache-2.0 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
3 apache-2.0 licensed to the apache software foundation asf under one or more contributor license agreements

[express or implied]
3 apache-2.0 distributed on an as is basis without warranties or conditions of any kind either express or implied see the license
3 epl-1.0 the program is provided on an as is basis without warranties or conditions of any kind either express or implied including without limitation any warranties or conditions of title

[mit licen]
2 mit (?:the )?mit licen[cs]e
2 mit-0 mit no attribution
2 mit (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?mit licen[cs]e

[opensource org]
3 mit opensource org licen[cs]es? mit(?: license)?
3 isc opensource org licen[cs]es? isc(?: license)?
3 apache-2.0 opensource org licen[cs]es? apache 2 0
3 bsd-2-clause opensource org licen[cs]es? bsd 2 clause
3 bsd-3-clause opensource org licen[cs]es? bsd 3 clause
3 gpl-2.0 opensource org licen[cs]es? gpl 2 0
3 gpl-3.0 opensource org licen[cs]es? gpl 3 0
3 mpl-2.0 opensource org licen[cs]es? mpl 2 0
3 artistic-2.0 opensource org licen[cs]es? artistic 2 0
3 zlib opensource org licen[cs]es? zlib

[bsd]
2 0bsd (?:zero clause bsd|bsd zero clause|bsd 0 clause)(?: licen[cs]e)?
2 bsd-1-clause (?:1 clause bsd|bsd 1 clause)(?: licen[cs]e)?
2 bsd-2-clause (?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)(?: style)? licen[cs]e
2 bsd-2-clause bsd 2 clause
2 bsd-3-clause (?:(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd|revised bsd)(?: style)? licen[cs]e
2 bsd-3-clause bsd 3 clause
2 bsd-4-clause (?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd|old bsd)(?: style)? licen[cs]e
1 bsd bsd (?:style )?licen[cs]e

[creative commons]
2 cc-by-1.0 creative commons attribution (?:version )?1 0(?: [a-z]+)? licen[cs]e
2 cc-by-2.0 creative commons attribution (?:version )?2 0(?: [a-z]+)? licen[cs]e
2 cc-by-2.5 creative commons attribution (?:version )?2 5(?: [a-z]+)? licen[cs]e
2 cc-by-3.0 creative commons attribution (?:version )?3 0(?: [a-z]+)? licen[cs]e
2 cc-by-4.0 creative commons attribution (?:version )?4 0(?: international)?(?: public)?(?: licen[cs]e)?
2 cc-by-sa-2.0 creative commons attribution share ?alike (?:version )?2 0
2 cc-by-sa-2.5 creative commons attribution share ?alike (?:version )?2 5
2 cc-by-sa-3.0 creative commons attribution share ?alike (?:version )?3 0
2 cc-by-sa-4.0 creative commons attribution share ?alike (?:version )?4 0
2 cc-by-nd-3.0 creative commons attribution no ?deriv(?:ative|atives|s)?(?: works)? (?:version )?3 0
2 cc-by-nd-4.0 creative commons attribution no ?deriv(?:ative|atives|s)?(?: works)? (?:version )?4 0
2 cc-by-nc-2.0 creative commons attribution non ?commercial (?:version )?2 0
2 cc-by-nc-3.0 creative commons attribution non ?commercial (?:version )?3 0
2 cc-by-nc-4.0 creative commons attribution non ?commercial (?:version )?4 0
2 cc-by-nc-sa-2.0 creative commons attribution non ?commercial share ?alike (?:version )?2 0
2 cc-by-nc-sa-3.0 creative commons attribution non ?commercial share ?alike (?:version )?3 0
2 cc-by-nc-sa-4.0 creative commons attribution non ?commercial share ?alike (?:version )?4 0
2 cc-by-nc-nd-3.0 creative commons attribution non ?commercial no ?deriv(?:ative|atives|s)?(?: works)? (?:version )?3 0
2 cc-by-nc-nd-4.0 creative commons attribution non ?commercial no ?deriv(?:ative|atives|s)?(?: works)? (?:version )?4 0
1 cc-by creative commons attribution(?: licen[cs]e)?
1 cc-by-sa creative commons attribution share ?alike(?: licen[cs]e)?
1 cc-by-nc creative commons attribution non ?commercial(?: licen[cs]e)?
2 cc0-1.0 creative commons (?:cc0|zero)(?: 1 0)?
1 cc creative commons licen[cs]e

[cc by]
2 cc-by-2.0 cc by 2 0
2 cc-by-2.5 cc by 2 5
2 cc-by-3.0 cc by 3 0
2 cc-by-4.0 cc by 4 0
2 cc-by-sa-2.0 cc by sa 2 0
2 cc-by-sa-2.5 cc by sa 2 5
2 cc-by-sa-3.0 cc by sa 3 0
2 cc-by-sa-4.0 cc by sa 4 0
2 cc-by-nc-2.0 cc by nc 2 0
2 cc-by-nc-3.0 cc by nc 3 0
2 cc-by-nc-4.0 cc by nc 4 0
2 cc-by-nd-3.0 cc by nd 3 0
2 cc-by-nd-4.0 cc by nd 4 0
2 cc-by-nc-sa-2.0 cc by nc sa 2 0
2 cc-by-nc-sa-3.0 cc by nc sa 3 0
2 cc-by-nc-sa-4.0 cc by nc sa 4 0
2 cc-by-nc-nd-3.0 cc by nc nd 3 0
2 cc-by-nc-nd-4.0 cc by nc nd 4 0
1 cc-by-sa cc by sa
1 cc-by-nc cc by nc
1 cc-by-nd cc by nd
1 cc-by-nc-sa cc by nc sa
1 cc-by-nc-nd cc by nc nd

[creativecommons org]
3 cc-by-2.0 creativecommons org licenses by 2 0
3 cc-by-2.5 creativecommons org licenses by 2 5
3 cc-by-3.0 creativecommons org licenses by 3 0
3 cc-by-4.0 creativecommons org licenses by 4 0
3 cc-by-sa-2.0 creativecommons org licenses by sa 2 0
3 cc-by-sa-3.0 creativecommons org licenses by sa 3 0
3 cc-by-sa-4.0 creativecommons org licenses by sa 4 0
3 cc-by-nd-3.0 creativecommons org licenses by nd 3 0
3 cc-by-nd-4.0 creativecommons org licenses by nd 4 0
3 cc-by-nc-3.0 creativecommons org licenses by nc 3 0
3 cc-by-nc-4.0 creativecommons org licenses by nc 4 0
3 cc-by-nc-sa-3.0 creativecommons org licenses by nc sa 3 0
3 cc-by-nc-sa-4.0 creativecommons org licenses by nc sa 4 0
3 cc-by-nc-nd-3.0 creativecommons org licenses by nc nd 3 0
3 cc-by-nc-nd-4.0 creativecommons org licenses by nc nd 4 0
3 cc0-1.0 creativecommons org publicdomain zero 1 0
3 public-domain creativecommons org publicdomain mark 1 0

[cc0]
2 cc0-1.0 cc0 1 0(?: universal)?
1 cc0-1.0 (?:licensed|released|published|available|dedicated) under (?:the )?cc0

[public domain]
2 unlicense this is free and unencumbered software released into the public domain
1 public-domain (?:released|placed|dedicated|put) (?:in|into|to) the public domain by (?:its|the) authors?
2 pddl-1.0 (?:open data commons )?public domain dedication and licen[cs]e

[open data commons]
2 odbl-1.0 open data commons open database licen[cs]e
2 odc-by-1.0 open data commons attribution licen[cs]e

[mozilla public]
2 mpl-1.0 mozilla public license (?:version |v ?)?1 0
2 mpl-1.1 mozilla public license (?:version |v ?)?1 1
2 mpl-2.0 mozilla public license (?:version |v ?)?2(?: 0)?
1 mpl mozilla public licen[cs]e
3 mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
3 mpl-1.1 the contents of this file are subject to the mozilla public license version 1 1

[eclipse]
2 epl-1.0 eclipse public license (?:version |v ?)?1 0
2 epl-2.0 eclipse public license (?:version |v ?)?2(?: 0)?
1 epl eclipse public licen[cs]e
2 edl-1.0 eclipse distribution license (?:version |v ?)?1 0

[public license]
2 cpl-1.0 common public license (?:version |v ?)?1 0
2 ipl-1.0 ibm public license (?:version |v ?)?1 0
2 cddl-1.0 common development and distribution license (?:cddl )?(?:version |v ?)?1 0
2 eupl-1.1 european union public licen[cs]e (?:eupl )?(?:version |v ?)?1 1
2 eupl-1.2 european union public licen[cs]e (?:eupl )?(?:version |v ?)?1 2
2 lppl-1.3 latex project public license (?:version |v ?)?1 3[a-c]?
1 lppl latex project public licen[cs]e
2 apsl-2.0 apple public source license (?:version |v ?)?2(?: 0)?
2 wtfpl do what the (?:fuck|f\S*) you want to public licen[cs]e
2 ms-pl microsoft public licen[cs]e
2 osl-3.0 open software license (?:version |v ?)?3(?: 0)?
2 sspl-1.0 server side public license(?: version 1| v ?1)?
2 cecill-2.1 cecill (?:free software )?license(?: agreement)? (?:version |v ?)?2 1

[development and distribution]
1 cddl common development and distribution licen[cs]e

[licen]
2 isc (?:the )?isc licen[cs]e
2 zlib (?:the )?zlib(?: libpng)? licen[cs]e
2 bsl-1.0 boost software licen[cs]e(?: version 1 0)?
2 artistic-1.0 artistic license (?:version |v ?)?1 0
2 artistic-2.0 artistic license (?:version |v ?)?2(?: 0)?
2 psf-2.0 (?:python software foundation|psf) licen[cs]e(?: version 2)?
2 php-3.01 php license (?:version |v ?)?3 01
2 ofl-1.1 sil open font licen[cs]e(?: version 1 1)?
2 openssl (?:the )?openssl licen[cs]e
2 ncsa university of illinois ncsa open source licen[cs]e
2 busl-1.1 business source licen[cs]e(?: 1 1| version 1 1)?
2 elastic-2.0 elastic licen[cs]e (?:version |v ?)?2(?: 0)?
2 unlicense released under the unlicense
2 ruby licensed under the same terms as ruby
2 perl (?:licensed|distributed) under the same terms as perl(?: itself)?
2 openrail-m (?:bigscience |creativeml )?open ?rail m licen[cs]e
2 ogl-uk-3.0 open government licen[cs]e (?:version |v ?)?3 0
1 ogl open government licen[cs]e
2 perl free software you can redistribute it and or modify it under the same terms as perl itself
"""

#: Phrases that always count, wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
