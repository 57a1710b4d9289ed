"""The empty-object rule stated through the JSON parser, for comparison."""

from __future__ import annotations

import json


def load_nulled(text: str):
    """Parse JSON text with every object without members read as null."""
    return json.loads(text, object_pairs_hook=lambda members: dict(members) or None)
