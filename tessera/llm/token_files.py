"""Token ids as flat binary files with 64-bit document offsets.

Documents are dealt into ranges of ``doc_id`` (NULL first, equal ids by text) and every range
becomes three files of plain little-endian integers:

* ``<name>.tokens``: unsigned ids, two bytes each if the vocabulary allows, else four;
* ``<name>.offsets``: where each document begins within the file, and the end (64 bits);
* ``<name>.docs``: the document ids (64 bits; ``NO_ID`` stands for NULL).

A manifest table lists the files in order with the number of tokens before each, a prefix sum
of the file totals, so any document's global position is its file's base plus its offset.
Every attempt of a task writes files of its own name, and only those of tasks that ended reach
the manifest, so lost executors leave nothing that is read.  Readers map the files into memory.

NULL and empty texts have the end mark only.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.shared_files import open_folder
from tessera.session import cut_lineage

NO_ID = -(1 << 63)
#: Text bytes per file: large files keep a tokenizer's words cached for longer.
FILE_BYTES = 64 << 20
CACHED_WORDS = 1_000_000

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it.  A byte-level pre-tokenizer never joins a character that
#: isn't white space with white space after it, so these parts can be encoded on their own.
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Letters that every version of Unicode in use knows as such: Latin, Greek and Cyrillic.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u052f"
#: A line break, a word or number with the space before it, and punctuation.  The usual byte-level
#: pattern always cuts between these three and never within the second.
PLAIN = re.compile(rf"(\n?)( ?(?:[{LETTERS}]+|[0-9]+))([{re.escape(string.punctuation)}]*)")


class WordEncoder(dict[str, bytes]):
    """A byte-level tokenizer that encodes each distinct word once while it is remembered.

    Plain words go straight to the tokenizer's model, several times faster than through all its steps.
    """

    def __init__(self, definition: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.dtype = dtype
        split = self.tokenizer.pre_tokenizer
        self.usual = (
            isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
            and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()))
        # How the model spells the characters of plain words.
        characters = re.findall(f"[ 0-9{LETTERS}]", "".join(map(chr, range(0x530)))) if self.usual else []
        self.spelling = {ord(c): split.pre_tokenize_str(c)[0][0] for c in characters}

    def __missing__(self, part: str) -> bytes:
        plain = PLAIN.fullmatch(part) if self.usual else None
        if plain is None:
            ids = self._packed(self.tokenizer.encode(part, add_special_tokens=False).ids)
        elif plain[2] == part:
            ids = self._packed([token.id for token in self.model.tokenize(part.translate(self.spelling))])
        else:
            # A new word is remembered without its punctuation, since most new words are rare.
            new = plain[2] not in self
            ids = b"".join([self[piece] for piece in plain.groups() if piece])
            if new:
                return ids
        self[part] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, PART.findall(text)))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode the texts of ``docs`` into files under ``folder``; returns the manifest.

    Manifest: ``part``, ``name``, ``dtype``, ``n_docs``, ``n_tokens`` and ``base``.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = lines.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    dtype = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(shared.value, dtype), np.array([end_id], dtype=dtype).tobytes()
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, part = uuid.uuid4().hex, None
        ids, offsets = [], [0]
        with system.open_output_stream(f"{path}/{name}.tokens") as out:
            for frame in frames:
                for text in frame["text"]:
                    coded = encoder.encode(text or "") + end
                    out.write(coded)
                    offsets.append(offsets[-1] + len(coded) // len(end))
                ids.append(frame["id"].to_numpy("<i8"))
                part = int(frame["part"].iloc[0]) if part is None and len(frame) else part
        for kind, values in (("offsets", np.array(offsets, dtype="<i8")), ("docs", np.concatenate([*ids, np.zeros(0, "<i8")]))):
            with system.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        if part is not None:
            yield pd.DataFrame({"part": [part], "name": [name], "dtype": [dtype], "n_docs": [len(offsets) - 1], "n_tokens": [offsets[-1]]})

    total = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    ranges = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text").repartitionByRange(
        int(1 + total // FILE_BYTES), "id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    written = cut_lineage(ranges.withColumn("part", F.spark_partition_id()).mapInPandas(
        write, "part int, name string, dtype string, n_docs bigint, n_tokens bigint"))
    # One row per file: the running sum over them gives each its base.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _mapped(folder: str, name: str, kind: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory, or fetched where the store allows no mapping."""
    system, path = open_folder(folder)
    where = f"{path}/{name}.{kind}"
    if not system.get_file_info(where).size:
        return np.zeros(0, dtype)
    if system.type_name == "local":
        return np.frombuffer(pa.memory_map(where).read_buffer(), dtype)
    return np.frombuffer(system.open_input_file(where).read_buffer(), dtype)


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (its global position) and ``token_ids``
    (binary, little-endian unsigned 32-bit)."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame.itertuples():
                tokens = _mapped(folder, file.name, "tokens", file.dtype)
                offsets, docs = _mapped(folder, file.name, "offsets", "<i8"), _mapped(folder, file.name, "docs", "<i8")
                for at in range(0, file.n_docs, 1000):
                    ends = offsets[at:at + 1001]
                    yield pd.DataFrame({
                        "id": docs[at:at + 1000], "start": file.base + ends[:-1],
                        "token_ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]})

    files = manifest.select("part", "name", "dtype", "n_docs", "base")
    spread = files.repartitionByRange(max(files.count(), 1), "part")
    return spread.mapInPandas(read, "id bigint, start bigint, token_ids binary").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start", "token_ids")
