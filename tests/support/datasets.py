"""Parametrize a test over the edge-case, realistic and empty datasets."""

import pytest

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir", "empty_dir"], indirect=True
)
