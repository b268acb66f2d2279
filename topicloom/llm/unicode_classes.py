"""Pin the split pattern's letter and number classes to Unicode 16 to match tiktoken.

The ``regex`` package tracks new Unicode releases, so without pinning, token ids would depend on
the installed version.
"""

from __future__ import annotations

import sys
import warnings
from functools import cache

import regex

from topicloom.llm.pretokens import SPLIT_PATTERN

# Letter and number code points assigned after Unicode 16.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# Expected number of code points per character class in Unicode 16.
_CLASS_SIZES = {r"\p{L}": 141_028, r"\p{N}": 1_911}


@cache
def pinned_split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` for ``regex``, excluding characters added after Unicode 16."""
    pattern = f"(?V1){SPLIT_PATTERN}"
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    for name, expected_size in _CLASS_SIZES.items():
        pinned_class = f"[{name}--[{_NEWER_UNICODE_RANGES}]]"
        if (
            sum(map(len, regex.findall(f"(?V1){pinned_class}+", all_chars)))
            != expected_size
        ):
            warnings.warn(
                f"this version of regex has another {name}, so rare token ids may differ"
            )
        pattern = pattern.replace(name, pinned_class)
    return pattern
