"""Load subword vocabularies from published tokenizer files.

A vocabulary is a set of byte strings. Word-initial pieces have a leading space; all other pieces
are continuations.
"""

import base64
from pathlib import Path

import sentencepiece


def read_vocabulary(path: str) -> set[bytes]:
    """Read a SentencePiece `.model`, a `.tiktoken` rank file, or a `##`-style WordPiece `.txt`."""
    parsers = {
        ".model": _parse_sentencepiece,
        ".tiktoken": _parse_tiktoken,
        ".txt": _parse_wordpiece,
    }
    file = Path(path)
    if file.suffix not in parsers:
        raise ValueError(
            f"{file.name} is not one of the vocabulary formats {sorted(parsers)}"
        )
    return parsers[file.suffix](file.read_bytes())


def _parse_sentencepiece(content: bytes) -> set[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.add(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.add(piece.replace("▁", " ").encode())
    return pieces


def _parse_tiktoken(content: bytes) -> set[bytes]:
    return {base64.b64decode(line.split()[0]) for line in content.splitlines() if line}


def _parse_wordpiece(content: bytes) -> set[bytes]:
    return {
        piece[2:] if piece.startswith(b"##") else b" " + piece
        for piece in content.split()
    }
