"""Wording of common licence notices, as templates.

``<<beginOptional>>...<<endOptional>>`` may be absent; ``<<var;words=LEAST-MOST>>`` stands for
that many words of any kind.  All other words are mandatory.  Case, punctuation and
white space do not count.
"""

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = (
    ("apache-2.0", """Licensed under the Apache License, Version 2.0
        <<beginOptional>>(the "License"); you may not use <<var;words=1-3>> except in compliance with the License<<endOptional>>"""),
    ("bsd-2-clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<beginOptional>>1<<endOptional>> Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2<<endOptional>>
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("bsd-3-clause", """this list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution. <<beginOptional>>3<<endOptional>> Neither the name of <<var;words=1-12>> may be used to
        endorse or promote products derived from this software without specific prior written permission."""),
    ("cc-by-4.0", """licensed under <<beginOptional>>a Creative Commons Attribution<<beginOptional>> 4.0<<endOptional>>
        International License<<endOptional>> <<beginOptional>>(<<endOptional>>CC BY 4.0"""),
    ("cc-by-nc-4.0", "licensed under <<beginOptional>>the terms of<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under <<beginOptional>>the terms of<<endOptional>> CC BY-SA 4.0"),
    ("gpl-2.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>>, version<<endOptional>> 2"),
    ("gpl-3.0", """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>>,
        version<<endOptional>> 3"""),
    ("gpl-or-later", """under the terms of the GNU General Public License as published by the Free Software Foundation; either
        version <<var;words=1-1>> of the License, or (at your option) any later version"""),
    ("isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""),
    ("mit", "<<var;words=1-1>> under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any
        person obtaining a copy of this software and associated documentation files <<beginOptional>>(the "Software")<<endOptional>>,
        to deal in <<var;words=1-3>> without restriction"""),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
)
