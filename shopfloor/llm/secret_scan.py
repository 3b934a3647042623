"""Secrets in text: known shapes, and strings that compression finds new.

Three patterns find assignments of credentials, access keys and long hex runs.
Other long strings that follow a sensitive word are judged by novelty: the
bytes they add to a zstandard frame of their surroundings, with a dictionary of
common identifiers.  Known values add little, random keys their whole length; names and
paths that are new there are told by the length of their words.  What directly follows
a secret, on the next line or after a dot, is judged too, and so is the body of a private
key as a whole.

Positions are code points, ends are exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import small_batches

KINDS = ("assign", "access", "hex", "novel")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_KEY_BODY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END")
_CONTINUED = (".", "\n", "\r\n")
_PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_SENSITIVE = re.compile(r"(?ai:password|passwd|pwd|secret|token|key|credential|auth|bearer|private|signature)")

#: Words of ordinary code and configuration, which are no news to the compressor.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key public_key client_id client_secret "
    "credential authorization authentication bearer basic signature session cookie username user email account "
    "config configuration settings environment production development staging test example sample default "
    "database connection string host hostname localhost port server service application instance cluster "
    "import export return function class const static public private protected void string integer boolean "
    "http https www com org net html json xml yaml path file folder directory name value type index length "
    "request response header content message error warning debug info true false null none undefined "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


class NoveltyScanner:
    """Finds the spans of one text.  ``novelty`` is the least share of its own
    length that a string must add to its compressed surroundings.  A string whose words
    and numbers have ``name_length`` characters or more on average is a name."""

    def __init__(self, novelty: float = 0.9, lead: int = 40, around: int = 400, name_length: float = 3.5):
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Negative levels only look for matches.  Others also recode single characters, at
        # a price that depends on the surroundings.
        self.compressor = zstandard.ZstdCompressor(level=-1, dict_data=primed, write_content_size=False)
        self.novelty, self.lead, self.around, self.name_length = novelty, lead, around, name_length

    def is_new(self, text: str, start: int, end: int) -> bool:
        own = text[start:end]
        pieces = _PIECE.findall(own)
        if not pieces or sum(map(len, pieces)) >= self.name_length * len(pieces):
            return False
        # A secret that stands there twice is no less a secret.
        near = (text[max(0, start - self.around) : start] + text[end : end + self.around]).replace(own, "").encode()
        added = len(self.compressor.compress(near + own.encode())) - len(self.compressor.compress(near))
        return added >= self.novelty * len(own)

    def spans(self, text: str) -> list[dict]:
        found = []
        if "=" in text or ":" in text:
            found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        known = sorted((s, e) for _, s, e in found)
        if "PRIVATE KEY-----" in text:
            bodies = [(m.end(1) - len(m[1].lstrip()), m.start(1) + len(m[1].rstrip())) for m in _KEY_BODY.finditer(text) if m[1].strip()]
            found += [("novel", *body) for body in bodies if self.is_new(text, *body)]
            known = sorted(known + bodies)
        last = -1  # where the last secret ends
        for m in _CANDIDATE.finditer(text):
            start, end = m.span()
            if any(s < end and start < e for s, e in known):
                last = end
            elif (_SENSITIVE.search(text, max(0, start - self.lead), start) or last >= 0 and text[last:start] in _CONTINUED) and self.is_new(text, start, end):
                found.append(("novel", start, end))
                last = end
        found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
        return [{"kind": k, "start": s, "end": e} for k, s, e in found]


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", novelty: float = 0.9) -> DataFrame:
    """``docs`` with the secrets of every whole text in column ``spans``, by
    start and kind.  The column replaces one of that name."""
    small_batches(docs)

    @F.arrow_udf(SPAN_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        scanner = NoveltyScanner(novelty)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([scanner.spans(t.as_py() or "") for t in column], kind)

    return docs.withColumn(spans, scan(F.col(text)))


def mask(text: str | None, spans: list[dict], placeholder: str) -> str | None:
    """The text with each run of overlapping spans replaced once."""
    if not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], placeholder]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", placeholder: str = "[secret]", novelty: float = 0.9) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced.  Nulls stay null."""
    small_batches(docs)

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        scanner = NoveltyScanner(novelty)
        return pa.array([mask(t, scanner.spans(t or ""), placeholder) for t in column.to_pylist()], pa.string())

    return docs.withColumn(text, clean(F.col(text)))
