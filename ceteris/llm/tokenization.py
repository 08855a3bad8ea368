"""Run pretrained tokenizers in Spark tasks, from Hugging Face ``.json`` or SentencePiece ``.model`` files."""

import hashlib
import importlib.metadata
import itertools
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20
# SentencePiece's marker for a space. Raw bytes are represented as <0xHH>.
SENTENCEPIECE_SPACE = "\u2581"
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_WORDS_PER_CALL = 100

# Maps each text to a list of 32-bit token ids.
Encoder = Callable[[pa.StringArray], pa.ListArray]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a vocabulary file, serialized with each task so executors do not need a local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{name}: expected one of {', '.join(_LIBRARY_BY_EXTENSION)}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the vocabulary and the tokenizer library version."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def token_bytes(self) -> list[bytes]:
        """Return each token's decoded bytes, indexed by id. A ``.json`` file must be a plain byte-level BPE."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=self.content)
            pieces = enumerate(model.id_to_piece(list(range(len(model)))))
            return [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(token_id)
                    else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
                )
                for token_id, piece in pieces
            ]
        spec = json.loads(self.content)
        if _byte_level_lengths(spec) is None:
            raise ValueError(
                "only the tokens of a plain byte-level BPE have bytes of their own"
            )
        alphabet = _byte_level_alphabet()
        tokens = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode()
            for token in spec.get("added_tokens") or []
        }
        return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]

    def encoder(self, specials_as_text: bool = False) -> Encoder:
        """Load a single-threaded encoder that does not add special tokens, truncate or pad.

        With ``specials_as_text``, special token strings are encoded as regular text, as SentencePiece always does.
        """
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            return _make_batch_encoder(
                SentencePieceProcessor(model_proto=self.content).encode
            )

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        base_encoder = _make_batch_encoder(
            lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        )
        token_lengths = _byte_level_lengths(json.loads(self.content))
        return (
            base_encoder
            if token_lengths is None
            else CachedWordEncoder(base_encoder, token_lengths)
        )


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], text_col: str, target_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``target_bytes`` (default ``SLICE_BYTES``) of text, as token ids use far more memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // (target_bytes or SLICE_BYTES),
            return_index=True,
        )
        for start, stop in itertools.pairwise([*starts, len(sizes)]):
            yield batch.slice(start, stop - start)
    # The worker is reused for other tasks, and Arrow's pool would otherwise retain this task's memory.
    pa.default_memory_pool().release_unused()


class CachedWordEncoder:
    """A byte-level BPE encoder that caches token ids so each distinct word is encoded only once.

    Byte-level BPE never merges a word with the whitespace or punctuation after it, so text can be split there and
    the ids of each word concatenated. The output matches the library's and is computed several times faster.
    """

    def __init__(self, encode: Encoder, token_bytes: np.ndarray):
        self.encode = encode
        self.token_bytes = token_bytes
        self._forget()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = _to_bytes_and_offsets(texts)
        split_mask = _find_safe_split_points(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = _to_string_array(data, word_offsets).dictionary_encode()

        cache_indices = (
            pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self.words) + np.arange(is_cache_miss.sum())
        self._learn(words.dictionary.filter(is_cache_miss))

        ids = self.ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, words: pa.StringArray) -> None:
        """Encode words in chunks to reduce call overhead, split the ids per word by byte length, and cache them."""
        data, offsets = _to_bytes_and_offsets(words)
        is_chunk_start = ~_find_safe_split_points(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        )
        ids = self.encode(_to_string_array(data, offsets[is_chunk_start])).flatten()
        id_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids.to_numpy()]), offsets, "right"
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays(
            [self.ids, pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)]
        )


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_batch(texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [np.array(encode(text), np.uint32) for text in texts.to_pylist()],
            pa.list_(pa.uint32()),
        )

    return encode_batch


def _byte_level_lengths(spec: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if ``spec`` is not a plain byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), spec.get("normalizer"))
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            _find_safe_split_points(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to the bytes they escape in byte-level BPE; visible Latin-1 is not escaped."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag offsets where a space or newline follows a visible character, or a comma or period follows a letter.

    The mask includes the end offset. Only ASCII and U+00C0 to U+07FF can count as visible, and only a-z as letters;
    missing a split point does not affect correctness.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return split_mask


def _to_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
