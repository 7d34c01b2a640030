"""Check that imports respect the package layering and that every query has a docstring."""

import re
from pathlib import Path

import troylake
from troylake.queries.registry import QUERIES

# Ordered from lowest to highest. A module may import from its own layer or any lower one.
LAYERS = [
    "schemas",
    "runtime",
    "functions",
    "operators",
    "sources",
    "storage",
    "plans",
    "learning",
    "jobs",
    "streaming",
    "dashboard",
    "queries",
    "cli",
    "llm",
]


def test_no_module_imports_from_higher_layer():
    root = Path(troylake.__file__).parent
    for module_path in root.rglob("[a-z]*.py"):
        layer_index = LAYERS.index(
            module_path.relative_to(root).with_suffix("").parts[0]
        )
        imported_layers = re.findall(
            r"^from troylake\.(\w+)", module_path.read_text("utf-8"), re.MULTILINE
        )
        assert set(imported_layers) <= set(LAYERS[: layer_index + 1]), module_path


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
