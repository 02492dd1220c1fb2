"""Read the vocabulary files of public tokenizers on the machine that submits the job."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"

_WORD_START = "▁"
_CONTINUATION = "##"


class WordPieces(NamedTuple):
    """A vocabulary of word-initial and continuation pieces. ``prefix`` is prepended to every word."""

    initial: list[str]
    continuing: list[str]
    prefix: str = ""


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_token_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str | Path) -> WordPieces:
    """Read a vocabulary from a SentencePiece ``.model``, excluding special tokens, or from a text file.

    A text file has one piece per line, with continuation pieces prefixed by ``##``.
    """
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split()
        continuing = [
            piece.removeprefix(_CONTINUATION)
            for piece in pieces
            if piece.startswith(_CONTINUATION)
        ]
        return WordPieces(
            [piece for piece in pieces if not piece.startswith(_CONTINUATION)],
            continuing,
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not any(fn(i) for fn in special_checks)
    ]
    initial = [piece for piece in pieces if piece.startswith(_WORD_START)]
    return WordPieces(
        initial,
        [piece for piece in pieces if not piece.startswith(_WORD_START)],
        _WORD_START,
    )
