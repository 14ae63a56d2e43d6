"""Load a SentencePiece model as a table of scored pieces and split text into words by its rules."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from deedworks.llm.batches import (
    TextFragments,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
)

SPACE_MARK = "▁"

_DECODE_BATCH_SIZE = 256


class PieceModel:
    """A unigram or BPE model with byte fallback. Pieces and words use plain spaces instead of ``SPACE_MARK``."""

    def __init__(self, path: str):
        self._serialised = Path(path).read_bytes()
        proto = formats.ModelProto.FromString(self._serialised)
        trainer = proto.trainer_spec
        normaliser = proto.normalizer_spec
        piece_types = proto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(
                "need a unigram or BPE model with byte fallback and only ordinary pieces"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self._adds_space = normaliser.add_dummy_prefix
        self._rewrites = (
            bool(normaliser.precompiled_charsmap) or normaliser.remove_extra_whitespaces
        )
        self.size = len(proto.pieces)
        self._unknown_id = trainer.unk_id
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        surfaces = []
        for piece_id, piece in enumerate(proto.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            surface = (
                {piece_types.NORMAL: text, piece_types.UNKNOWN: trainer.unk_surface}
                .get(piece.type, "")
                .encode()
            )
            if piece.type == piece_types.NORMAL:
                self.pieces[text] = piece_id, piece.score
            elif piece.type == piece_types.BYTE:
                surface = bytes([int(text[1:-1], 16)])
                self.byte_ids[surface[0]] = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())

        # Allow a word boundary between two bytes if the second starts a character and no piece contains the pair.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        data, offsets = flatten_bytes(pa.array(list(self.pieces)))
        inner_idx = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_cut[data[inner_idx - 1], data[inner_idx]] = False

    def words(self, texts: pa.Array) -> TextFragments:
        """Normalise texts and split them at boundaries no piece can span, so each word encodes independently."""
        if self._rewrites:
            processor = SentencePieceProcessor(model_proto=self._serialised)
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        split_before = np.zeros(len(data), bool)
        split_before[1:] = self._may_cut.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        return TextFragments(data, offsets, split_before)

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        texts = []
        for start in range(0, len(ids), _DECODE_BATCH_SIZE):
            id_lists = ids[start : start + _DECODE_BATCH_SIZE]
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self._unknown_id
            )
            data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for text in to_binary_array(
                data, offsets[counts_to_offsets(lengths)]
            ).to_pylist():
                texts.append(
                    text.decode(errors="replace").removeprefix(" " * self._adds_space)
                )
        return pa.array(texts, pa.string())

    def table(self) -> pa.Table:
        """Return each ``piece`` with its ``id`` and ``score``: a log probability, or see ``_build_merge_table``."""
        scores = {text: score for text, (_, score) in self.pieces.items()}
        if self.is_bpe:
            table = _build_merge_table(scores)
        else:
            table = pa.table(
                {
                    "piece": list(scores),
                    "score": pa.array(scores.values(), pa.float32()),
                }
            )
        ids = [self.pieces[text][0] for text in table["piece"].to_pylist()]
        return table.append_column("id", pa.array(ids, pa.int32()))

    def endings(self, width: int) -> pa.Table:
        """Return each ``width``-character suffix (``ending``) with the length of its longest piece (``reach``)."""
        max_lengths = {
            text[-width:]: len(text)
            for text in sorted(self.pieces, key=len)
            if len(text) >= width
        }
        schema = pa.schema({"ending": pa.string(), "reach": pa.int32()})
        return pa.table([list(max_lengths), list(max_lengths.values())], schema=schema)


def _build_merge_table(priorities: dict[str, float]) -> pa.Table:
    """Score BPE pieces so that a forward pass over the lattice reproduces the result of BPE merging.

    The model's scores only rank its merges, so summing them is meaningless. Instead, a piece a + b forms
    at the end of a text if and only if the text before b ends in the piece a when that merge is applied.
    This holds if the last piece of that prefix is a, or extends a to the left through later merges only.
    These left extensions form a tree, which is numbered in preorder, latest merges first. The pieces that
    allow a + b then have a ``score`` between ``low`` and ``high``, and ``tail`` is the length of b. Of all
    pieces that form at one position, the final one has the highest score.

    Tied merges, as in runs of spaces, apply left to right, so the left one does not count as later.
    No merge may outrank the merges of its parts. Unreachable pieces are omitted.
    """
    merges = {
        text: pair
        for text in priorities
        if (pair := _find_last_merge(text, priorities))
    }
    if any(
        len(part) > 1 and priorities[part] < priorities[text]
        for text, pair in merges.items()
        for part in pair
    ):
        raise ValueError("need a BPE model in which no piece outranks its parts")
    children = defaultdict(list)
    for text in sorted(merges, key=priorities.get):
        children[merges[text][1]].append(text)
    preorder, subtree_end = {}, {}

    def number_subtree(text: str) -> None:
        preorder[text] = len(preorder)
        for child in children[text]:
            number_subtree(child)
        subtree_end[text] = len(preorder) - 1

    for text in priorities:
        if len(text) == 1:
            number_subtree(text)
    rows = [
        (text, preorder[text], 1, -1, len(preorder))
        for text in priorities
        if len(text) == 1
    ]
    for text, (a, b) in merges.items():
        later_merge_ends = (
            subtree_end[child]
            for child in children[a]
            if priorities[child] < priorities[text]
        )
        rows.append(
            (
                text,
                preorder[text],
                len(b),
                preorder[a],
                max(later_merge_ends, default=preorder[a]),
            )
        )
    schema = pa.schema(
        {"piece": pa.string()}
        | dict.fromkeys(["score", "tail", "low", "high"], pa.int32())
    )
    return pa.table(list(zip(*rows)), schema=schema)


def _find_last_merge(piece: str, priorities: dict[str, float]) -> list[str] | None:
    """Return the two symbols that BPE merges to form ``piece``, or None if no merge produces it."""
    symbols = list(piece)
    while len(symbols) > 2:
        candidates = [
            (-priorities[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in priorities
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols if len(symbols) == 2 else None
