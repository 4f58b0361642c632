"""Dataset specs, file readers and writers, and catalog helpers."""

from pitwall.sources.catalog import Layers, overwrite_table
from pitwall.sources.files import read_raw
from pitwall.sources.specs import ALL_SPECS, SPECS, DatasetSpec, spec

__all__ = ["ALL_SPECS", "SPECS", "DatasetSpec", "Layers", "overwrite_table", "read_raw", "spec"]
