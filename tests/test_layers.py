"""Check that each package imports only from lower layers."""

import re
from pathlib import Path

import pytest

import wardledger

LAYERS = ["functions", "storage", "operators", "sources", "plans", "streaming", "cli"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    higher_layers = set(LAYERS[LAYERS.index(layer) + 1 :])
    for module in (Path(wardledger.__file__).parent / layer).rglob("*.py"):
        imported = re.findall(
            r"^from wardledger\.(\w+)", module.read_text(encoding="utf-8"), re.MULTILINE
        )
        assert higher_layers.isdisjoint(imported), module


def test_llm_package_is_not_imported_by_other_packages():
    root = Path(wardledger.__file__).parent
    for module in set(root.rglob("*.py")) - set(root.glob("llm/**/*.py")):
        assert "wardledger.llm" not in module.read_text(encoding="utf-8"), module
