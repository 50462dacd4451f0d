"""Secrets in text: known formats, and strings that zstandard finds novel.

Three patterns find credentials of known formats.  Other secrets have no format, but they
don't compress: a candidate near a word such as "key" or "auth" is measured by the bytes it
adds when the text around it is compressed with a dictionary of ordinary words and identifiers.
Names and paths add little, secrets as much as random text of their length.
"""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_ASSIGNED = 12
# A run that is too short never holds a longer one, so these ask for the length at once.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

SENSITIVE = re.compile(
    r"password|passwd|secret|token|credential|private|api.?key|access.?key|auth|bearer|signature|session|login|key", re.I | re.A)
SENSITIVE_WORDS = (b"passw", b"secret", b"token", b"credential", b"private", b"key", b"auth", b"bearer",
                   b"signature", b"session", b"login")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
#: A side of an assignment inside a candidate, such as the value in NAME=value; "=" may only pad its end.
SIDE = re.compile(r"[A-Za-z0-9+/_.~-]{16,}(?:=+(?![A-Za-z0-9+/_.~-]))?")
#: Characters before a candidate in which a sensitive word must stand.
CONTEXT = 64
#: Characters on either side of a candidate that the compressor sees.
SURROUNDINGS = 256
LEVEL = 9
#: Share of the bytes of random text from which a string counts as novel.  Names and paths need 0.4 to 0.8.
MIN_NOVELTY = 0.87
#: Beginnings and endings that are as common as words in code and addresses.
COMMON_PARTS = "https://www. http://localhost:8080/ .example.com/ /usr/local/bin/ /home/user/ .html .json get_ set_ is_ has_"


@lru_cache(maxsize=1)
def compressor(vocabulary: str) -> zstandard.ZstdCompressor:
    """A compressor that knows the words of a tokenizer's vocabulary file, the most frequent ones last."""
    tokens = json.loads(Path(vocabulary).read_text())["model"]["vocab"]
    words = dict.fromkeys(w for token in sorted(tokens, key=tokens.get) for w in re.findall("[a-z_]{4,}", token.lower()))
    primer = zstandard.ZstdCompressionDict(" ".join([*reversed(words), COMMON_PARTS]).encode(),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primer.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=primer, write_content_size=False, write_dict_id=False)


def random_like(candidate: str) -> str:
    """Random text of the same length and kinds of characters, always the same for one candidate."""
    kinds = [kind for kind in (ascii_lowercase, ascii_uppercase, digits) if not set(kind).isdisjoint(candidate)]
    return "".join(random.Random(candidate).choices("".join(kinds), k=len(candidate)))


def novelty(text: str, start: int, end: int, vocabulary: str) -> float:
    """Compressed bytes that a candidate adds to the text around it, as a share of what random text adds.

    Other copies of the candidate nearby don't make it less novel.
    """
    candidate = text[start:end]
    # The outermost run may be a part of such a copy.
    before = re.sub(r"^\S+", "", text[max(0, start - SURROUNDINGS):start]) if start > SURROUNDINGS else text[:start]
    after = text[end:end + SURROUNDINGS]
    after = re.sub(r"\S+\Z", "", after) if end + SURROUNDINGS < len(text) else after
    before, after = before.replace(candidate, ""), after.replace(candidate, "")

    def size(middle: str) -> int:
        return len(compressor(vocabulary).compress(f"{before}{middle}{after}".encode()))

    known = size("")
    return (size(candidate) - known) / max(1, size(random_like(candidate)) - known)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Places of strings that may be secrets, in order; a name before "=" is no part of its value."""
    for m in CANDIDATE.finditer(text):
        sides = [side.span() for side in SIDE.finditer(text, *m.span())] if "=" in m[0] else []
        yield from sides or [m.span()]


def find_secrets(text: str, vocabulary: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then in the order of KINDS.

    A novel span never overlaps one of a known format.  The words of the tokenizer file
    ``vocabulary`` count as ordinary.
    """
    raw = text.encode().lower()
    spans = []
    if any(word in raw for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] if b"akia" in raw else []
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(word in raw for word in SENSITIVE_WORDS):
        known, nth, reach = sorted(span[1:] for span in spans), 0, 0
        for start, end in candidates(text):
            candidate = text[start:end]
            # Candidates come in order, so each known span is looked at once.
            while nth < len(known) and known[nth][0] < end:
                reach = max(reach, known[nth][1])
                nth += 1
            if (reach <= start and re.search(r"\d|[a-z][A-Z]", candidate) and re.search(r"[A-Za-z]", candidate)
                    and SENSITIVE.search(text, max(0, start - CONTEXT), start)
                    and novelty(text, start, end, vocabulary) >= MIN_NOVELTY):
                spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column, vocabulary: str) -> Column:
    """The secrets of a text as an array of (kind, start, end); empty for a null or empty text.

    Texts are scanned whole at any length and each on its own, so repeated rows give equal
    results and an empty table an empty one.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "", vocabulary)]
                         for t in texts], kind)

    return scan.asNondeterministic()(text)
