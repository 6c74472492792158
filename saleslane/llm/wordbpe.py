"""Byte-pair encoding of whole words in linear time, and decoding through an offset table.

Merging pairs in order of rank is replaced by a search for the one token
sequence that merging would give.  An Aho-Corasick automaton lists the tokens
that begin at each place of a word.  The longest is tried first and must be
compatible with the token before it: merging the two tokens' parts in order of
rank must not produce a merge across their border.  Where nothing fits, the
search steps back and takes a shorter token; a place found to be a dead end is
never tried again.

The vocabulary is a BPE model in tokenizers' JSON form with a word-end suffix,
lower-cased and NFC-normalised text, and white space dropped.  A null text is
an empty one.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WORD_END = "\n"  # stands for the suffix of a word's last character; never part of a word
CACHED_WORDS = 400_000

# The vocabulary's split pattern for lower-case ASCII text.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class WordEncoder:
    """Exact encoder and decoder for one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.special.values():
                text = token.removesuffix(suffix) + WORD_END if token.endswith(suffix) and token != suffix else token
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

        self.merged: dict[tuple[int, int], int] = {}  # pair of tokens -> rank of its merge
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> rank of the merge that made it, left, right
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made = vocab[left + right]
            self.merged[vocab[left], vocab[right]] = rank
            self.parts.setdefault(made, (rank, vocab[left], vocab[right]))
        self.compatible: dict[tuple[int, int], bool] = {}

        by_id = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        texts = [(by_id.get(i, "") + " ").encode() for i in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.token_offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        self.words: dict[str, bytes] = {}  # by word
        self.runs: dict[str, bytes] = {}  # by text between spaces

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the border between two adjacent tokens unmerged."""
        known = self.compatible.get((left, right))
        if known is None:
            known = self.compatible[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # Undo the latest merge on either side, step by step.  At each step both
        # neighbours of the border exist until that merge; an earlier merge of the two would have won.
        until_left = until_right = len(self.merged)
        while True:
            rank = self.merged.get((left, right))
            made_left, made_right = self.parts.get(left, (-1,))[0], self.parts.get(right, (-1,))[0]
            # Of equal ranks the leftmost pair merges first: the border pair comes after
            # merges inside the left token and before those inside the right one.
            if rank is not None and rank < until_left and rank <= until_right:
                return False
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until_left = made_left
                left = self.parts[left][2]
            else:
                until_right = made_right
                right = self.parts[right][1]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word in byte-level characters, without its end mark."""
        text = word + WORD_END
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, token in self.automaton.iter(text):
            starting[last - token[0] + 1].append(token)  # shorter tokens end, and are reported, earlier
        ids: list[int] = []
        left = [starting[0]]  # tokens still to try at each place on the way, longest last
        places = [0]
        dead = set()
        while places[-1] < len(text):
            options, place = left[-1], places[-1]
            while options:
                length, token = options.pop()
                if place + length not in dead and (not ids or self._fits(ids[-1], token)):
                    ids.append(token)
                    place += length
                    places.append(place)
                    left.append(list(starting[place]) if place < len(text) else [])
                    break
            else:
                if not ids:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                dead.add(place)
                ids.pop()
                left.pop()
                places.pop()
        return ids

    def _run_ids(self, run: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of a run of text without spaces."""
        if run.isascii() and run.isprintable():
            pieces = ASCII_PIECES.findall(run.lower())
        else:
            pieces = [piece for piece, _ in self.split(self.normalize(run))]
        found = []
        for piece in pieces:
            ids = self.words.get(piece)
            if ids is None:
                ids = np.array(self.word_ids(piece), dtype="<u4").tobytes()
                self._remember(self.words, piece, ids)
            found.append(ids)
        return b"".join(found)

    @staticmethod
    def _remember(cache: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) < 64:
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            cache[text] = ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        parts = self.special_split.split(text) if any(t in text for t in self.special) else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            for run in part.replace("\n", " ").split(" "):
                ids = self.runs.get(run)
                if ids is None:
                    ids = self._run_ids(run)
                    self._remember(self.runs, run, ids)
                found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of encoded ids: the tokens' own texts with a space between them."""
        token = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        if not len(token):
            return b""
        out = []
        for at in range(0, len(token), 1 << 18):
            first = self.token_offsets[token[at : at + (1 << 18)]]
            size = self.token_offsets[token[at : at + (1 << 18)] + 1] - first
            shift = np.repeat(first - (np.cumsum(size) - size), size)
            out.append(self.token_bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)[:-1]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and vocabulary, so that its word cache lasts over tasks."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian 32-bit integers."""
    return _coded(docs, tokenizer_path, decode=False)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the UTF-8 text that the ids decode to."""
    return _coded(docs, tokenizer_path, decode=True)


def _coded(docs: DataFrame, tokenizer_path: str, decode: bool) -> DataFrame:
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 500):
                ids = [encoder.encode(t or "") for t in texts.slice(at, 500).to_pylist()]
                columns = {"doc_id": batch.column("doc_id").slice(at, 500), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array([encoder.decode(i) for i in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", decoded binary" * decode
    return docs.select("doc_id", "text").mapInArrow(code, schema)
