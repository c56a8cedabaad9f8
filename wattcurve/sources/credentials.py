"""Read secrets for external services from environment variables."""

from __future__ import annotations

import os
import re

# Matches unedited template placeholders such as "changeme" or "your_token_here".
_PLACEHOLDER = re.compile(r"changeme|.*_here", re.IGNORECASE)


def get_secret(env_var: str) -> str | None:
    """Return the environment variable's value, or None if it is unset, blank or a placeholder."""
    value = os.environ.get(env_var, "").strip()
    return None if value in ("", env_var) or _PLACEHOLDER.fullmatch(value) else value
