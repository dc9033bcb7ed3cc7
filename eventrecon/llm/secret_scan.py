"""Find credentials in texts: known forms, and random strings that tokenise badly.

A byte-pair vocabulary packs natural text into few tokens.  Keys and passwords
are random, so they need many tokens for their length.  After known digests and
identifiers are ruled out, few characters per token mark a string as a secret.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventrecon.llm.tables import with_longs

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Random strings are looked for among runs of these characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests in either case, UUIDs, and words or numbers joined by hyphens, underscores or slashes are not secrets.
# A run of letters alone can be a word or a key, which its characters per token tell.
KNOWN = re.compile(r"[0-9A-F]+|[0-9a-f]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                   r"|([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([-_/=]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))+[-_/=]*")
MAX_CHARS_PER_TOKEN = 2.0

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The contents of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines})


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each match of the known forms."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_spans(text: str, taken: list[tuple[int, int, int]], tokens: tiktoken.Encoding,
                 most: float) -> list[tuple[int, int, int]]:
    """Spans outside ``taken`` with at most ``most`` characters per token."""
    found, reach, others = [], 0, iter(sorted(taken))
    following = next(others, None)
    for m in CANDIDATE.finditer(text):
        # Candidates and taken spans are both walked in order; ``reach`` is where those begun so far end.
        while following and following[0] < m.end():
            reach, following = max(reach, following[2]), next(others, None)
        if (not KNOWN.fullmatch(m[0])
                and reach <= m.start()
                and len(m[0]) <= most * len(tokens.encode_ordinary(m[0]))):
            found.append((m.start(), 3, m.end()))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _scanned(ranks: bytes, most: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks)
        for batch in batches:
            counts, base, every = ([], [], [], []), [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = base_spans(text)
                more = random_spans(text, spans, tokens, most)
                for kind, column in enumerate(counts):
                    column.append(sum(s[1] == kind for s in spans + more))
                base.append(_joined(spans))
                every.append(_joined(spans + more))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            columns |= {f"n_{kind}": pa.array(c, pa.int64()) for kind, c in zip(KINDS, counts)}
            yield pa.RecordBatch.from_pydict(columns | {"base_spans": pa.array(base, pa.string()),
                                                        "spans": pa.array(every, pa.string())})
    return of_batches


def find_secrets(docs: DataFrame, vocabulary: str | None = None,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Spans of credentials in each text, as ``kind:start:end`` in code points, by start.

    Returns the columns of ``docs`` without ``text``, the number of spans of
    each kind, the spans of known forms (``base_spans``) and all ``spans``.
    Null and empty texts have none.  Columns named like a result are replaced.
    """
    names = [f"n_{kind}" for kind in KINDS]
    docs = docs.drop(*names, "base_spans", "spans")
    schema = with_longs(docs.drop("text"), *names)
    schema = T.StructType([*schema.fields, T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())])
    return docs.mapInArrow(_scanned(vocabulary_ranks(docs.sparkSession, vocabulary), max_chars_per_token), schema)
