"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, and words repeat heavily in a corpus.
Texts are therefore split into pieces at those boundaries, and each distinct piece is encoded once.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

from heritor.llm.ragged import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_CACHE_SIZE = 800_000
TEXTS_PER_CALL = 64
WORD_DELIMITERS = "!\"#$%&'()*+,-./:;=?"
IS_WORD_DELIMITER = np.isin(np.arange(256), list(WORD_DELIMITERS.encode()))
# Matches UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return str(Path(directory, name))


class SharedTokenizer:
    """A tokenizer broadcast to the executors. Only the driver needs access to the file.

    Each Python worker parses the definition once and reuses it, with its piece cache, across tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets for non-null texts, adding no special tokens."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"].encode(texts)


class Encoder:
    """Encodes piecewise when that is guaranteed to give the same ids, otherwise by whole text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_piece:
            id_lists = pa.array(
                self._encode_whole(texts.to_pylist()), pa.large_list(pa.uint32())
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_bytes(
            self._ids_of(distinct_pieces).take(pieces.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, pieces: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._known.get, pieces))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_entries = self._encode_pieces([pieces[index] for index in miss_indices])
        self._known.update(
            islice(new_entries.items(), PIECE_CACHE_SIZE - len(self._known))
        )
        for index in miss_indices:
            packed_ids[index] = new_entries[pieces[index]]
        return pa.array(packed_ids, pa.large_binary())

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Map each piece to its packed token ids.

        Plain words bypass the pre-tokenizer, which would not split them anyway.
        """
        words = list(filter(PLAIN_WORD_PATTERN.fullmatch, pieces))
        to_byte_level = normalizers.ByteLevel().normalize_str
        apply_bpe = self._tokenizer.model.tokenize
        byte_level_words = to_byte_level(b"0".join(words).decode()).split("0")
        word_token_ids = (
            [token.id for token in apply_bpe(word)] for word in byte_level_words
        )
        ids_by_piece = dict(zip(words, map(_pack_ids, word_token_ids)))
        remaining = [piece for piece in pieces if piece not in ids_by_piece]
        ids_by_piece.update(
            zip(
                remaining,
                map(_pack_ids, self._encode_whole(map(bytes.decode, remaining))),
            )
        )
        return ids_by_piece

    def _encode_whole(self, texts: Iterable[str]) -> Iterator[list[int]]:
        for batch in batched(texts, TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer always starts a new token.

    Boundaries fall before a space adjacent to a visible ASCII character, on both sides of a line
    break between two such characters, and between a Latin-1 letter and any of ``WORD_DELIMITERS``.
    """
    padded = np.pad(data, 2)
    prev2_byte, prev_byte, current_byte, next_byte = (
        padded[shift : shift + len(data) + 1] for shift in range(4)
    )
    follows_visible, precedes_visible = (
        (neighbour > 0x20) & (neighbour < 0x7F) for neighbour in (prev_byte, next_byte)
    )
    follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    follows_letter |= (prev2_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    is_line_break = (current_byte == ord("\n")) & follows_visible & precedes_visible
    is_boundary = (current_byte == ord(" ")) & (follows_visible | precedes_visible)
    is_boundary |= (
        is_line_break
        | np.roll(is_line_break, 1)
        | follows_letter & IS_WORD_DELIMITER[current_byte]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Check that a tokenizer is plain byte-level BPE with no added token that splitting breaks."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and all(
            not PLAIN_WORD_PATTERN.fullmatch(token["content"].encode())
            and not set(token["content"]) & set(" \n" + WORD_DELIMITERS)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )
