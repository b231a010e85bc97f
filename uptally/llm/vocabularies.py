"""Path resolution for tokenizer files, which are read on the driver and sent to the executors."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder) / name
