"""Locate and read public tokenizer files on the machine that submits the job."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Pre-tokenization regex for byte-level BPE. Tokens are only merged within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_FILE_BYTES = 64 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, which must be small enough to broadcast."""
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {_MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines containing a base64-encoded token and its rank into a token-to-rank mapping."""
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
