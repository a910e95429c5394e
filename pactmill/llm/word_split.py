"""Pre-tokenisation: split texts into the words that byte pair encoding processes independently.

Which characters a regex matches as letters depends on the engine's Unicode version. To keep token
ids stable, characters newer than the Unicode version used by tiktoken are treated as symbols.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The code points of the letters and digits that were assigned after Unicode 16.
_NEWER_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_CHARACTER = "[{}]".format(
    regex.sub(r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_RANGES.strip())
)

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def split_words(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` for each UTF-8 text. ``texts`` must not contain nulls."""
    word_regex = regex.compile(pattern)
    strings = texts.cast(pa.large_string(), safe=False)
    newer_char_flags = pc.match_substring_regex(strings, _NEWER_CHARACTER).to_pylist()
    for content, has_newer_chars in zip(texts.to_pylist(), newer_char_flags):
        text = content.decode(errors="replace")
        if has_newer_chars:
            masked = regex.sub(_NEWER_CHARACTER, _REPLACEMENT_CHARACTER, text)
            yield [
                text[match.start() : match.end()]
                for match in word_regex.finditer(masked)
            ]
        else:
            yield word_regex.findall(text, concurrent=False)
