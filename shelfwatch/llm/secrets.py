"""Secrets in text: known shapes, and strings that a compressor primed with code finds new.

A string next to words such as "secret" or "bearer" is measured by how many
bytes it adds to its compressed surroundings. The compressor starts from a
dictionary of common identifiers, so names and prose add little and random keys
add almost their full length. A single long word that the dictionary lacks does
so too; strings without digits, and names, paths and versions put together from
plain words and numbers, must therefore also be long when coded by the letter
pairs of the dictionary, which words of other languages are not. Web addresses
are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents

# Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "novel"]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make a neighbouring string suspicious.
_SENSITIVE = "password|passwd|pwd|secret|token|api_?key|credential|private[ _]?key|bearer|auth(?:[^o]|oriz|$)"
_NEAR = re.compile(f"(?:{_SENSITIVE})", re.IGNORECASE | re.ASCII)
_STRING = re.compile(r"(?=[A-Za-z0-9+/_.&=-]{12})[A-Za-z0-9+/_=-]+(?:[.&][A-Za-z0-9+/_=-]+)*")
# Shorter strings are no secrets; those under LONG are only right after the sensitive word itself.
SHORT, LONG = 12, 16
_NAMED = re.compile(rf"""(?:{_SENSITIVE})\w*["']?[ \t]*[:=]?[ \t]*["']?$""", re.IGNORECASE | re.ASCII)
# Names, paths and versions: parts that are one word, with up to two digits after it, or one number each.
_PLAIN = re.compile(r"(?:(?:(?:[A-Za-z]?[a-z]+|[A-Z]+)[0-9]{0,2}|[0-9]+)(?:[+/_.&=-]+|$))+")
# Two words with only spaces between them: prose, which ends a list or block of strings.
_PROSE = re.compile(r"\w[ \t]+\w")
# A text without a match of this has neither a known shape nor a sensitive word.
_ANY = f"(?i:{_SENSITIVE})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"

BEFORE, AROUND = 48, 256
# Compressed bits a character must add; random hexadecimal digits add about 4.
LEAST_BITS = 3.5
# Bits a letter must take when coded by letter pairs: random letters take about 6, words 4 to 5.
LEAST_PAIR_BITS = 5.0

# Common identifiers and configuration words that prime the compressor.
IDENTIFIERS = """
    abstract access account active address admin api application args array async auth authorization await base64 bearer begin bool
    boolean bucket buffer build byte cache callback case catch char class client cloud code column config configuration connect connection
    const constructor container content context continue controller cookie count create credential current data database date debug
    default define delete description destination dict directory disable document double element email enable encode encoding endpoint
    environment error event example exception execute export extends false field file filter final float format frame from function
    generate get global group handler hash header height host html http https id image implements import include index info init input
    insert instance integer interface internal item iterator json key keyword label lambda language length level library limit list load
    local localhost location login long manager map match message metadata method mode model module name namespace native network node
    none null number object offset operation option order output package page parameter parent parse password path pattern payload
    permission pointer policy pool port position prefix print private process profile project property protected protocol provider proxy
    public query queue random range read record redirect reference refresh region register release remote remove render replace request
    require reset resource response result return role root route row run schema scope script search secret select self sender sequence
    server service session set settings shared signature size socket source stack start state static status storage store stream string
    struct style success super switch symbol sync system table target task template temp text thread throw time timeout timestamp title
    token total trace transaction transform true try type undefined union unique unsigned update upload url user username util uuid valid
    validate value variable vector version view void volume while widget width window worker write xml yaml zone
"""


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def known_spans(text: str) -> list[Span]:
    """Spans of the known shapes: assignments, access keys and long runs of hexadecimal digits."""
    found = [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [Span("hex", *m.span()) for m in _LONG_HEX.finditer(text)]


class Novelty:
    """Measures how many compressed bits a string adds to the text around it."""

    def __init__(self, dictionary: str = IDENTIFIERS):
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary.encode()))
        words = f" {' '.join(dictionary.lower().split())} "
        self.pairs, self.letters = Counter(zip(words, words[1:])), Counter(words[:-1])

    def bits(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode()
        added = len(self.compressor.compress(around + text[start:end].encode())) - len(self.compressor.compress(around))
        return 8 * added / (end - start)

    def pair_bits(self, string: str) -> float:
        """Bits a letter takes when coded by the one before it; other characters count as spaces."""
        letters = " " + re.sub("[^a-z]+", " ", string.lower())
        return sum(-log2((self.pairs[x, y] + 0.3) / (self.letters[x] + 0.3 * 27)) for x, y in zip(letters, letters[1:])) / (len(letters) - 1)

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Strings in sensitive context that are new to the compressor and touch no known span.

        The context reaches over a whole list or block of strings, up to the next prose.
        """
        found = []
        listed = None  # where the last string in sensitive context ended
        for m in _STRING.finditer(text):
            length = m.end() - m.start()
            if length < SHORT or length < LONG and not _NAMED.search(text, max(0, m.start() - BEFORE), m.start()):
                continue
            near = _NEAR.search(text, max(0, m.start() - BEFORE), m.start())
            if not near and (listed is None or _PROSE.search(text, listed, m.start())):
                listed = None
                continue
            listed = m.end()
            address = m[0].startswith("//") and text[: m.start()].endswith(":")
            mixed = re.search("[0-9]", m[0]) and not _PLAIN.fullmatch(m[0].lstrip("/"))
            if re.search("[A-Za-z]", m[0]) and not address and (mixed or self.pair_bits(m[0]) >= LEAST_PAIR_BITS):
                apart = all(m.end() <= s.start or s.end <= m.start() for s in known)
                if apart and self.bits(text, *m.span()) >= LEAST_BITS:
                    found.append(Span("novel", *m.span()))
        return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    novelty = Novelty()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        texts = batch.column(1)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False)).to_pylist():
            text = texts[i].as_py()
            known = known_spans(text)
            spans = sorted(known + novelty.spans(text, known), key=lambda s: (s.start, KINDS.index(s.kind)))
            found[i] = [{**s._asdict(), "value": text[s.start : s.end]} for s in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end, value) by start, for every row of docs.

    Offsets count code points and end is exclusive. A null or empty text has no
    secrets. Kinds: assign, access, hex and novel.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, f"doc_id {kind}, secrets array<struct<kind string, start int, end int, value string>>"
    )


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, without the secret values."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts[:3],
        F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind != 'novel')")), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"),
        counts[3],
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents."""
    return secret_report(find_secrets(documents(spark, data_dir)))
