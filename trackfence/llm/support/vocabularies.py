"""Path resolution for public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_vocabulary_path(name: str | os.PathLike) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``, and return any other path unchanged.

    The file is read on the driver. Executors receive its contents with their tasks.
    """
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )
