"""SentencePiece BPE vocabulary, with the vectorised steps around the lattice search: word splitting and id lookup."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hubbub.llm.batches import split_strings, flatten_strings, lengths_to_offsets

# A merge is packed into one integer: its rank in the high bits, and the byte offset of the boundary it removes in
# this many low bits.
OFFSET_BITS = 12

_SPACE_MARK = "▁"
# Prepending this private-use character to a word stops the model's dummy prefix (a leading space) from merging with it.
_OUT_OF_VOCAB_CHAR = "\U0010fffd"
_NORMALIZATION_PROBE = " Ａ  ﬁ\n"


@dataclass(frozen=True)
class PieceTable:
    """A SentencePiece model and its vocabulary as UTF-8 bytes, with the whitespace marker replaced by a plain space."""

    model: bytes
    spellings: pa.Array
    is_normal: np.ndarray
    byte_ids: np.ndarray
    joined_bytes: np.ndarray

    @classmethod
    def read(cls, path: str) -> PieceTable:
        """Load a BPE model. It must use byte fallback and no normalisation, as is typical of LLM tokenizers."""
        processor = SentencePieceProcessor(model_file=path)
        ids = range(len(processor))
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        preserves_text = processor.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        has_integer_scores = all(processor.get_score(i).is_integer() for i in ids)
        if not (
            preserves_text
            and has_integer_scores
            and all(map(processor.is_byte, byte_ids.tolist()))
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_normal = np.array(
            [not any(check(i) for check in special_checks) for i in ids]
        )
        pieces = [
            (
                processor.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
                if is_normal[i]
                else b""
            )
            for i in ids
        ]
        mergeable_pairs = np.zeros((256, 256), bool)
        mergeable_pairs[
            tuple(np.array([pair for piece in pieces for pair in pairwise(piece)]).T)
        ] = True
        mergeable_pairs[:, 0x80:0xC0] = True
        for byte, i in enumerate(byte_ids):
            pieces[i] = bytes([byte])
        pieces = pa.array(pieces, pa.large_binary())
        return cls(
            processor.serialized_model_proto(),
            pieces,
            is_normal,
            byte_ids,
            mergeable_pairs.ravel(),
        )

    def merge_table(self) -> pa.Table:
        """Return each multi-character ``piece`` with the ``merges`` that build it."""
        processor = SentencePieceProcessor(model_proto=self.model)
        normal_ids = np.flatnonzero(self.is_normal).tolist()
        _, ranks = np.unique(
            [-processor.get_score(i) for i in normal_ids], return_inverse=True
        )
        piece_ranks = dict(
            zip(self.spellings.take(normal_ids).to_pylist(), ranks.tolist())
        )
        rows = [
            {"piece": piece, "merges": merges}
            for piece in piece_ranks
            if (merges := _get_piece_merges(piece, piece_ranks))
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"piece": pa.binary(), "merges": pa.list_(pa.int32())})
        )

    def words(self, texts: pa.Array) -> pa.LargeListArray:
        """Add the model's leading space to each non-empty text and split at boundaries that no piece can span."""
        spaced = pc.replace_substring(texts, _SPACE_MARK, " ")
        spaced = pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(spaced, 0, 0, " "),
        )
        data, offsets = flatten_strings(spaced)
        return split_strings(
            data,
            offsets,
            ~self.joined_bytes[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )

    def ids_after(self, words: pa.Array, merges: pa.Array) -> pa.ListArray:
        """Apply each word's ``merges`` and return its piece ids. Out-of-vocabulary characters fall back to bytes."""
        data, offsets = flatten_strings(words)
        is_start = data & 0xC0 != 0x80
        word_starts = np.repeat(offsets[:-1], pc.list_value_length(merges).to_numpy())
        is_start[word_starts + merges.flatten().to_numpy() % (1 << OFFSET_BITS)] = False
        normal_ids = np.flatnonzero(self.is_normal)
        indices = (
            pc.index_in(
                split_strings(data, offsets, is_start).values,
                self.spellings.take(normal_ids),
            )
            .fill_null(-1)
            .to_numpy()
        )
        indices = indices[np.cumsum(is_start) - 1]
        ids = np.where(indices < 0, self.byte_ids[data], normal_ids[indices])
        emit_mask = is_start | (indices < 0)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(emit_mask)[offsets], ids[emit_mask].astype(np.int32)
        )

    def ids_directly(self, words: pa.Array) -> pa.ListArray:
        """Encode each word with the ``sentencepiece`` library, whose cost grows only with the word's length."""
        processor = SentencePieceProcessor(model_proto=self.model)
        n_prefix_ids = len(processor.encode(_OUT_OF_VOCAB_CHAR))
        ids = [
            processor.encode(_OUT_OF_VOCAB_CHAR + word.decode())[n_prefix_ids:]
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def texts(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids and nulls are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        data, offsets = flatten_strings(self.spellings.take(flat_ids).fill_null(b""))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        raw_texts = (
            data[start:end].tobytes().removeprefix(b" ")
            for start, end in pairwise(bounds)
        )
        return pa.array(
            (text.decode(errors="replace") for text in raw_texts), pa.string()
        )


def _get_piece_merges(piece: bytes, piece_ranks: dict[bytes, int]) -> list[int]:
    """Return the BPE merges that build a piece from its characters, or an empty list if it is unreachable."""
    parts = [character.encode() for character in piece.decode()]
    merges = []
    while candidates := [
        (piece_ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(parts), 1)
        if a + b in piece_ranks
    ]:
        rank, i = min(candidates)
        merges.append(rank << OFFSET_BITS | sum(map(len, parts[:i])))
        parts[i - 1 : i + 1] = [parts[i - 1] + parts[i]]
    return merges if len(parts) == 1 else []
