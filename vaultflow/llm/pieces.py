"""The vocabulary of a SentencePiece model, and how a text splits into runs that no piece crosses."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_RUN = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceModel:
    """Pieces with their ids and scores, read from the bytes of a ``.model`` file.

    Only models that leave the text as it is (no normalisation rules, white space
    kept, one space put in front) and have a piece for every byte are supported.
    """

    def __init__(self, data: bytes):
        model = model_pb2.ModelProto.FromString(data)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model normalises its texts; only identity models are supported")
        self.additive = model.trainer_spec.model_type == 1
        self.text = [p.piece for p in model.pieces]
        self.score = [p.score for p in model.pieces]
        self.kind = [p.type for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.byte_ids = [i for i, kind in enumerate(self.kind) if kind == _BYTE]
        if len(self.byte_ids) != 256 or _USER_DEFINED in self.kind:
            raise ValueError("the model needs byte pieces and no user-defined ones")
        self.longest = max(map(len, self.ids))
        # a space that follows another character always starts a piece
        self.spaces_lead = all(SPACE not in p.lstrip(SPACE) for p in self.ids)

    def raw_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        out = [p.replace(SPACE, " ").encode() if k == _NORMAL else b"" for p, k in zip(self.text, self.kind)]
        for value, id_ in enumerate(self.byte_ids):
            out[id_] = bytes([value])
        out[self.kind.index(_UNKNOWN)] = " ⁇ ".encode()
        return out

    def runs(self, text: str) -> list[str]:
        """The text with its front space, cut before every space that follows another character.

        Each run is given without its first space mark.
        """
        if not text:
            return []
        if not self.spaces_lead:
            return [text.replace(" ", SPACE)]
        if "  " not in text and text[0] != " " and SPACE not in text:
            return text.split(" ")
        marked = _RUN.findall(SPACE + text.replace(" ", SPACE))
        return [run[1:] for run in marked]


@lru_cache(maxsize=2)
def load(data: bytes) -> PieceModel:
    """The model of these bytes, built once per Python process."""
    return PieceModel(data)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    """The bytes of a model file, read where the job is started and sent to the tasks (about half a megabyte)."""
    with open(path, "rb") as file:
        return file.read()
