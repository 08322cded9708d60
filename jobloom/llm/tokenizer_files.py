"""Readers for the vocabulary files of public tokenizers. Files are read on the driver and shipped with the job."""

import base64
import json
import os
from pathlib import Path


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Parse a rank file, in which each line holds a base64-encoded token followed by its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_byte_level_tokenizer(path: str | Path) -> str:
    """Return a tokenizer's JSON, validating that it uses the standard byte-level regex and does not modify the text."""
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not is_byte_level
        or modifies_text
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return text
