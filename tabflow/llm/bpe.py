"""BPE encoding and decoding with reuse of repeated chunks.

A rolling hash cuts texts into chunks, so passages that documents share give equal
chunks, and each task encodes such a chunk once.  Cuts are moved to the next place where
white space begins.  There the tokens of both chunks should be those of the whole text;
the words on both sides are encoded together to see whether they are.  If not, the two
chunks are encoded again as one, and so on until all joins agree.

The words of a new chunk that earlier chunks held keep their tokens.  Reuse stays within a
task: sending chunks between machines costs more than encoding them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.chunks import cut_points
from tabflow.llm.words import code_points
from tabflow.llm.workers import frees_memory, give_back_memory, no_cycle_search
from tabflow.session import read_table

VOCABULARY = "word_bpe_49k.json"
#: Bytes that a task remembers; when there are more, it forgets what it has not met again since the last time.
REMEMBERED = 32 << 20
#: Bytes of an entry besides its word and tokens, roughly.
ENTRY = 150
#: Which code points are white space; those behind the last entry are not.
WHITE = np.array([chr(c).isspace() for c in range(0x3002)])
#: Where a word begins, with the white space before it.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
#: White space before a blank or line break, which then begins no word, or the control character that ``split_words`` uses.
ODD_SPACE = re.compile(r"\s[ \n]|\0")
#: Characters of the documents that are encoded, and handed on, at once.
AT_ONCE = 1 << 17
#: Documents that are decoded at once.
DECODED = 256


def split_text(text: str) -> list[str]:
    """``text`` in chunks that begin where white space begins; most of them hold some dozens of words."""
    codes = code_points(text)
    begins = np.flatnonzero((codes[1:] == 32) | (codes[1:] == 10)) + 1
    begins = begins[~WHITE[np.minimum(codes[begins - 1], len(WHITE) - 1)]]
    cuts = np.array(cut_points(codes, 6, 9, 128, 4096)[:-1], np.int64)
    begins = np.concatenate([[0], begins, [len(codes)]])
    borders = np.unique(np.concatenate([[0, len(codes)], begins[np.searchsorted(begins, cuts, "left")]])).tolist()
    return [text[a:b] for a, b in zip(borders, borders[1:])]


def split_words(chunk: str) -> list[str]:
    """The words of a chunk, each with the white space before it; plain replacement does for most chunks."""
    if ODD_SPACE.search(chunk):
        return WORD_START.split(chunk)
    return chunk.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def words_at_join(left: str, right: str) -> tuple[str, str]:
    """The last word of one chunk and the first of the next."""
    at = max(left.rfind(" "), left.rfind("\n"), 0)
    while at and left[at - 1].isspace():
        at -= 1
    end = WORD_START.search(right)
    return left[at:], right[: end.start()] if end else right


class ChunkEncoder:
    """Encodes texts and remembers the tokens of chunks by digest, and those of the words in them.

    ``by_words`` suits tokenizers that part texts where white space begins, as most do.  For
    others, new chunks are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED, by_words: bool = True) -> None:
        self.tokenizer, self.remembered, self.by_words = tokenizer, remembered, by_words
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = self.encoded = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], tokens: list[bytes]) -> None:
        self.words.update(zip(words, tokens))
        self.held += ENTRY * len(words) + 2 * sum(map(len, words)) + sum(map(len, tokens))

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words with white space before them as one text, parted by where tokens start; one by one if a token crosses words."""
        found = self.tokenizer.encode("".join(words), add_special_tokens=False)
        starts, stops = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found)).reshape(-1, 2).T
        edges = np.cumsum([len(w) for w in words])
        ends = np.searchsorted(starts, edges)
        if not len(found) or ends[-1] < len(found) or (np.diff(starts) < 0).any() or (stops[ends - 1] > edges).any():
            return [array("i", found).tobytes() for found in self._ids(words)]
        ids, ends = np.array(found.ids, np.int32).tobytes(), (4 * ends).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_words(self, words: set[str]) -> tuple[list[str], list[bytes]]:
        """The words in some order, and the tokens of each."""
        alone = [w for w in words if not w or w[0] not in " \n" or w[-1].isspace()] if self.by_words else list(words)
        together = list(words.difference(alone))
        tokens = [array("i", found).tobytes() for found in self._ids(alone)]
        return alone + together, tokens + (self._encode_together(together) if together else [])

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        unknown = words.difference(self.words)
        fresh = unknown.difference(self.older)
        again = list(unknown - fresh)
        self._remember(again, [self.older[w] for w in again])
        self._remember(*self._encode_words(fresh))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text.  A new chunk's tokens are joined from those of its words."""
        if self.held > self.remembered:
            self.chunks, self.older, self.words, self.held = {}, self.words, {}, 0
        split = [split_text(text) for text in texts]
        keys = [[xxhash.xxh3_128_digest(p.encode("utf-8", "surrogatepass")) for p in pieces] for pieces in split]
        joins = [[words_at_join(a, b) for a, b in zip(pieces, pieces[1:])] for pieces in split]
        new = {k: p for ks, pieces in zip(keys, split) for k, p in zip(ks, pieces) if k not in self.chunks}
        chunks = {k: split_words(p) if self.by_words else [p] for k, p in new.items()}
        self._learn({w for pairs in joins for pair in pairs for w in pair}.union(*chunks.values()))
        both = dict(zip(*self._encode_words({a + b for pairs in joins for a, b in pairs})))
        for key, words in chunks.items():
            self.chunks[key] = b"".join(map(self.words.__getitem__, words))
            self.held += ENTRY + len(self.chunks[key])
        self.encoded += len(new)
        told = []
        for pieces, ks, pairs in zip(split, keys, joins):
            tokens = [self.chunks[k] for k in ks]
            apart = [both[a + b] != self.words[a] + self.words[b] for a, b in pairs]
            told.append(np.frombuffer(b"".join(self._repaired(pieces, tokens, apart) if any(apart) else tokens), np.int32))
        return told

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def _repaired(self, pieces: list[str], tokens: list[bytes], apart: list[bool]) -> list[bytes]:
        """Chunks whose joins do not agree are encoded again as one text."""
        merged = [[pieces[0]]]
        for piece, wrong in zip(pieces[1:], apart):
            if wrong:
                merged[-1].append(piece)
            else:
                merged.append([piece])
        told = iter(tokens)
        out = []
        for group in merged:
            known = [next(told) for _ in group]
            out.append(known[0] if len(group) == 1 else array("i", self._ids(["".join(group)])[0]).tobytes())
        return out


class Decoder:
    """Decodes lists of tokens; where the tokenizer only puts blanks between tokens, whole arrays at a time."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        known = tokenizer.get_vocab(with_added_tokens=True)
        names = [tokenizer.id_to_token(i) for i in range(max(known.values(), default=-1) + 1)]
        self.names = pa.array(names, pa.string()) if tokenizer.decoder is None and None not in names else None

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        if self.names is None:
            return pa.array((self.tokenizer.decode(r, skip_special_tokens=False) for r in rows.to_pylist()), pa.string())
        stops = pc.subtract(rows.offsets, rows.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(stops, self.names.take(rows.flatten())), " ")


def load_tokenizer(path: str) -> str:
    """The tokenizer file as text, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def token_arrays(encoder: ChunkEncoder, texts: pa.Array) -> Iterator[pa.ListArray]:
    """The tokens of ``texts`` in small arrays, so that those of a whole batch never wait in memory together."""
    waiting, size = [], 0
    for i, text in enumerate(texts, 1):
        waiting.append(text.as_py() or "")
        size += len(waiting[-1])
        if size > AT_ONCE or i == len(texts):
            with no_cycle_search():
                tokens = encoder.encode_all(waiting)
            stops = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(tokens)))
            waiting, size = [], 0


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """Token ids of ``text`` under the tokenizer file at ``path`` (read on the driver); null counts as empty."""
    shared = spark.sparkContext.broadcast(load_tokenizer(path))

    @F.arrow_udf("array<int>")
    @frees_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ChunkEncoder(Tokenizer.from_str(shared.value))
        give_back_memory()  # loading takes more than the tokenizer keeps
        for texts in batches:
            yield from token_arrays(encoder, texts)

    return run(text)


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text that the tokenizer makes of ``ids``, special tokens included."""
    shared = spark.sparkContext.broadcast(load_tokenizer(path))

    @F.arrow_udf("string")
    @frees_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(Tokenizer.from_str(shared.value))
        give_back_memory()
        for rows in batches:
            for start in range(0, len(rows), DECODED):
                yield decoder.decode_all(rows.slice(start, DECODED))

    return run(ids)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the tokens and the decoded text of every document."""
    path = default_vocabulary()
    coded = read_table(spark, folder, "documents").select("doc_id", encode(spark, F.col("text"), path).alias("ids"))
    coded = coded.withColumn("decoded", decode(spark, F.col("ids"), path))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
