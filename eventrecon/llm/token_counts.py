"""Count the tokens of texts as a sentencepiece vocabulary gives them.

Merges only ever build entries of the vocabulary.  No entry has a space behind
another character, or a mark behind a letter or digit, so no merge crosses these places:
a text falls into pre-tokens whose counts add up.  Many of them are
entries of the vocabulary themselves.  Which entries encode alone as one token is
established once, by encoding each; these are looked up, and only the rest is
merged by the library.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventrecon.llm.tables import with_longs
from eventrecon.llm.tokens import Block, blocks

# The vocabulary writes a space as this character, and puts one before each text.
SPACE = "▁"
# A task remembers the counts of about this many merged pre-tokens, then starts anew.
MEMORY = 1 << 19


def vocabulary(spark: SparkSession, path: str | None = None) -> bytes:
    """The contents of a model file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _of_bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


WORDED = _of_bytes(string.ascii_letters + string.digits)
MARKS = _of_bytes(string.punctuation + "\n")
# Encoded before a pre-token that has no space, this keeps it from merging with the space put before each text.
GUARD = "\n"


def whole_tokens(model: bytes) -> list[bytes]:
    """The pre-tokens that are one token, found by encoding each entry of the vocabulary alone.

    Fails for a vocabulary whose entries cross the places where texts are split.
    """
    tokens = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokens.id_to_piece(i) for i in range(tokens.get_piece_size())
              if not (tokens.is_control(i) or tokens.is_unknown(i) or tokens.is_byte(i) or tokens.is_unused(i))]
    crossing = re.compile(f"[^{SPACE}]{SPACE}|[A-Za-z0-9][{re.escape(string.punctuation)}]|\n")
    if any(map(crossing.search, pieces)) or tokens.encode(" a") == tokens.encode("a"):
        raise ValueError("this vocabulary joins words or drops spaces, so texts cannot be counted by pre-tokens")
    parts = [piece.replace(SPACE, " ").encode() for piece in pieces]
    # A single space behind a text's last word is the bare space symbol.
    return [part for part, count in zip(parts, merged_counts(tokens, parts)) if count == 1 or part == b" "]


def merged_counts(tokens: sentencepiece.SentencePieceProcessor, parts: list[bytes]) -> list[int]:
    """The number of tokens of each pre-token, from the library, which puts a space before all it encodes."""
    texts = [part[1:].decode() if part[:1] == b" " else GUARD + part.decode() for part in parts]
    return [len(ids) - (0 if part[:1] == b" " else 2) for part, ids in zip(parts, tokens.encode(texts, num_threads=1))]


def pre_tokens(block: Block) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of a block, and the first one of each text (``n + 1`` bounds)."""
    filled = np.diff(block.bounds) > 0
    data = np.insert(block.data, block.bounds[:-1][filled], 32)
    texts = block.bounds + np.append(0, np.cumsum(filled))
    # A space belongs to the run before it, which may also hold the space symbol itself.
    spaced = np.append(False, data == 32)
    spaced[3:] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    starts = (data == 32) & ~spaced[:-1]
    starts[1:] |= MARKS[data[1:]] & WORDED[data[:-1]]
    starts[texts[:-1][filled]] = True
    starts = np.flatnonzero(starts)
    offsets = np.append(starts, len(data)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return found, np.searchsorted(starts, texts)


def _counted(model: bytes, whole: list[bytes]):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, known = sentencepiece.SentencePieceProcessor(model_proto=model), pa.array(whole, pa.large_binary())
        merged: dict[bytes, int] = {}
        for batch in batches:
            sizes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for block in blocks(batch.column("text")):
                found, texts = pre_tokens(block)
                found = found.dictionary_encode()
                rest = np.flatnonzero(~pc.is_in(found.dictionary, value_set=known).to_numpy(zero_copy_only=False))
                parts = found.dictionary.take(pa.array(rest)).to_pylist()
                new = [part for part in parts if part not in merged]
                if len(merged) > MEMORY:
                    new, merged = parts, {}
                merged.update(zip(new, merged_counts(tokens, new)))
                count = np.ones(len(found.dictionary), np.int64)
                count[rest] = [merged[part] for part in parts]
                sums = np.append(0, np.cumsum(count[found.indices.to_numpy()]))
                counts.append(sums[texts[1:]] - sums[texts[:-1]])
                sizes.append(np.diff(block.bounds))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"n_bytes": pa.array(np.concatenate(sizes)),
                                                        "n_tokens": pa.array(np.concatenate(counts))})
    return of_batches


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The columns of ``docs`` without ``text``, and each text's ``n_bytes`` and ``n_tokens``.

    Counts equal those of the sentencepiece library for the whole text, without
    tokens for its begin and end.  Null and empty texts have none.  Repeated rows
    are counted each; columns named like a result are replaced.
    """
    content = vocabulary(docs.sparkSession, model)
    docs = docs.drop("n_bytes", "n_tokens")
    schema = with_longs(docs.drop("text"), "n_bytes", "n_tokens")
    return docs.mapInArrow(_counted(content, whole_tokens(content)), schema)
