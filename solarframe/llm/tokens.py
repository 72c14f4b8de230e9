"""Token ids of documents, by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from solarframe.llm.stage import texts_of

#: Words whose ids a Python worker remembers at least, some 60 MB; it never remembers much more than twice as many.
REMEMBERED = 250_000
#: New words encoded as one text, which is faster than one by one.
ENCODED_TOGETHER = 500
#: A small Latin or Cyrillic letter or a digit, and a mark behind it. The two are never in one token.
BORDER = r"([0-9a-z\x{DF}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{430}-\x{45F}])([!#$%&()*+,\-./:;=?@\[\]^_`{|}~\"])"
#: A capital and the first byte of a character from U+0300 on, where combining marks begin.
COMPOSED = re.compile(rb"[A-Z][\xCC-\xF4]")


def lowered(text: str) -> bytes:
    """The text with its ASCII words lower-cased, to remember fewer, and mostly the others too; a capital before a
    combining mark is left to the tokenizer, which composes letters first."""
    data = text.encode()
    if COMPOSED.search(data):
        return b" ".join(x.lower() if x.isascii() else x for x in data.split())
    return data.lower()


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids.

    This holds for byte-level tokenizers that split at white space and drop it, keep runs of letters whole, and
    lower-case; text with a special token's opening ``<|`` is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.model = self.tokenizer.model

    def encode_new(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``. Nothing is left to normalize or split in one of small letters in ASCII, so it
        goes straight to the model, which is faster."""
        others = []
        for word in words:
            if word.isalpha() and word.islower():
                ids = [x.id for x in self.model.tokenize(word.decode())]
                self.known[word] = pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        for at in range(0, len(others), ENCODED_TOGETHER):
            part = others[at : at + ENCODED_TOGETHER]
            texts = [x.decode() for x in part]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids, starts = np.array(found.ids, "<u4").tobytes(), [start for start, _ in found.offsets]
            ends = (4 * np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))).tolist()
            for word, start, end in zip(part, [0, *ends], ends):
                self.known[word] = ids[start:end]

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words. Words that have not come up for long are forgotten."""
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if ids := self.before.get(word):
                    self.known[word] = ids
                else:
                    new.append(word)
        self.encode_new(new)
        return [self.known[x] for x in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = {i: text for i, text in enumerate(texts) if "<|" in text}
        plain = pa.array([b"" if "<|" in x else lowered(x) for x in texts], pa.large_string())
        # Apart from the marks behind them, there are far fewer distinct words.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, BORDER, r"\1 \2"))
        # Each distinct word is looked up once; its ids are then copied to all its places.
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = self.ids_of(distinct)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, place = np.cumsum(sizes) - sizes, places.indices.to_numpy()
        counts = sizes[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        tokens = np.frombuffer(b"".join(ids), "<u4")[np.arange(ends[-1]) + np.repeat(starts[place] - ends[:-1], counts)]
        cuts = ends[words.offsets.to_numpy()]
        found = [tokens[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]
        for i, text in whole.items():
            found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return found


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, piece_tokens: int, end_id: int, id_col="doc_id", text_col="text"
) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``piece_tokens``.

    Returns ``id`` (a null one as the largest long), ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). ``end_id`` follows
    each document; an empty or null text is that id alone. The file must be at ``tokenizer_path`` on every
    executor.
    """
    size = 4 * piece_tokens
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for key, ids in zip(part["id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids += end
                    rows += [(key, i, i * piece_tokens, ids[i * size : (i + 1) * size]) for i in range(-(-len(ids) // size))]
                keys, pieces, starts, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    return texts_of(docs, id_col, text_col).mapInArrow(
        tokenize, "id long, piece int, start long, length long, ids binary"
    )
