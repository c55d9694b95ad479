"""Fingerprints of configuration and source code, used as cache keys for stored results."""

import hashlib
from importlib.resources import files


def fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def code_of(*relative_paths: str) -> str:
    """Fingerprint source files in this package. A directory expands to the modules it contains."""
    roots = [files("spokewise") / relative_path for relative_path in relative_paths]
    paths = [
        path for root in roots for path in (root.iterdir() if root.is_dir() else [root])
    ]
    return fingerprint(
        sorted(path.read_bytes() for path in paths if path.name.endswith(".py"))
    )
